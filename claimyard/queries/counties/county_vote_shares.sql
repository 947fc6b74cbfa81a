SELECT year, state_po AS state, printf('%05d', trunc(county_fips)::BIGINT) AS fips, party, min(county_name) AS county,
       sum(candidatevotes)::BIGINT AS votes, sum(totalvotes)::BIGINT AS totvotes,
       sum(candidatevotes) / nullif(sum(totalvotes), 0) AS voteperc
FROM county_votes
WHERE year > 2015 AND party <> 'OTHER' AND NOT isnan(county_fips) AND COLUMNS(* EXCLUDE (precinct)) IS NOT NULL
GROUP BY ALL
