-- uses: county_party_margins
SELECT year, state, fips, 100 * margin AS x, 100 * maskcoverage AS y FROM county_party_margins WHERE NOT isnan(maskcoverage)
