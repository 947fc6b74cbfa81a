-- uses: county_party_margins
SELECT side AS layer, year, state, fips, lat, lon, 100 * abs(margin) AS weight,
       max(weight) OVER (PARTITION BY side) * if(side = 'rep', 4, 1) AS max_intensity, weight / max_intensity AS intensity
FROM county_party_margins
WHERE lat IS NOT NULL AND lon IS NOT NULL AND margin <> 0
