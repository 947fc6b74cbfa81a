-- uses: county_scatter_points
SELECT state, year, count(*) AS points, if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM county_scatter_points
GROUP BY state, year
