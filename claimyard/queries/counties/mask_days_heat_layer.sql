-- uses: geocode_counties
SELECT state, fips, lat, lon, maskdays::DOUBLE AS weight, max(weight) OVER () AS max_intensity,
       weight / nullif(max_intensity, 0) AS intensity
FROM geocode_counties
WHERE lat IS NOT NULL AND lon IS NOT NULL AND maskdays IS NOT NULL
