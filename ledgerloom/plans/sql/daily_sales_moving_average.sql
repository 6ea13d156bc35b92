SELECT OrderDate, CAST(round(day, 2) AS DOUBLE) AS day_total,
       CAST(sum(day) OVER (ORDER BY OrderDate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM (SELECT OrderDate, sum(amount) AS day FROM fact GROUP BY 1) ORDER BY OrderDate
