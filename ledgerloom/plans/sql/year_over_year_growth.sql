SELECT a.Region, a.Year, CAST(round(a.exact, 2) AS DOUBLE) AS Total, CAST(round(b.exact, 2) AS DOUBLE) AS previous_total,
       CAST((a.exact - b.exact) AS DOUBLE) / CAST(b.exact AS DOUBLE) AS growth
FROM (SELECT Region, year(OrderDate) AS Year, sum(amount) AS exact FROM fact GROUP BY 1, 2) a
LEFT JOIN (SELECT Region, year(OrderDate) AS Year, sum(amount) AS exact FROM fact GROUP BY 1, 2) b
  ON a.Region = b.Region AND a.Year = b.Year + 1
ORDER BY a.Region, a.Year
