SELECT Region, ProductCategory, CAST(round(exact, 2) AS DOUBLE) AS Total,
       CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY Region) AS DOUBLE) AS share
FROM (SELECT Region, ProductCategory, sum(amount) AS exact FROM fact GROUP BY 1, 2)
ORDER BY Region, share DESC, ProductCategory
