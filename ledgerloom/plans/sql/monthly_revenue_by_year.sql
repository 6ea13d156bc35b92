SELECT year(OrderDate) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month, count(*) AS order_lines,
       count(DISTINCT CustomerID) AS customers, CAST(round(sum(amount), 2) AS DOUBLE) AS Total
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
