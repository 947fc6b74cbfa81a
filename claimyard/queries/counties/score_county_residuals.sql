-- uses: county_scatter_points, county_mask_trend
SELECT year, state, fips, x AS margin_pct, y AS coverage_pct, intercept + slope * x AS predicted_pct,
       y - predicted_pct AS residual
FROM county_scatter_points JOIN county_mask_trend ON scope = year::VARCHAR
