-- uses: county_vote_shares, geocode_counties
SELECT year, state, fips, dem.county, dem.voteperc AS dem_share, rep.voteperc AS rep_share, dem_share - rep_share AS margin,
       if(margin >= 0, 'dem', 'rep') AS side, maskcoverage, lat, lon
FROM county_vote_shares AS dem
JOIN county_vote_shares AS rep USING (year, state, fips)
JOIN geocode_counties USING (state, fips)
WHERE dem.party = 'DEMOCRAT' AND rep.party = 'REPUBLICAN' AND margin IS NOT NULL
