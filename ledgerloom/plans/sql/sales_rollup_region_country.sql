SELECT CASE grouping(Region, Country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       Region, Country, CAST(round(sum(amount), 2) AS DOUBLE) AS Total
FROM fact GROUP BY ROLLUP (Region, Country)
ORDER BY grouping(Region, Country) DESC, Region NULLS FIRST, Country NULLS FIRST
