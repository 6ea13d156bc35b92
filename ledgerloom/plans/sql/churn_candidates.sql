SELECT CustomerID, Name, max(OrderDate) AS last_order_date,
       CAST(datediff('day', max(OrderDate), (SELECT max(OrderDate) FROM fact_order_detail)) AS INTEGER) AS days_silent,
       CAST(round(sum(amount), 2) AS DOUBLE) AS Total
FROM fact GROUP BY CustomerID, Name HAVING days_silent > 180 ORDER BY days_silent DESC, CustomerID
