-- uses: county_scatter_points
SELECT scope, count(x) AS points, if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM unnest(['all', '2016', '2020']) AS scopes(scope) LEFT JOIN county_scatter_points ON scope IN ('all', year::VARCHAR)
GROUP BY scope
