WITH best AS (
    SELECT lower(term) AS place, lat, lon
    FROM lookup_lists
    WHERE list_name = 'gazetteer'
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY entry_id) = 1
)
SELECT state, upper(county) AS county, printf('%02d%03d', statefips, countyfips) AS fips, lat, lon, maskdays, days, maskcoverage
FROM county_mandates
LEFT JOIN best ON place = lower(trim(county, e' \t\n\x0b\f\r') || ', ' || trim(state, e' \t\n\x0b\f\r'))
