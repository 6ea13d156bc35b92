SELECT CustomerID, OrderDate, CAST(round(day, 2) AS DOUBLE) AS day_total,
       CAST(round(sum(day) OVER (PARTITION BY CustomerID ORDER BY OrderDate), 2) AS DOUBLE) AS running_total
FROM (SELECT CustomerID, OrderDate, sum(amount) AS day FROM fact GROUP BY 1, 2)
ORDER BY CustomerID, OrderDate
