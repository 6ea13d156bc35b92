SELECT CustomerID, Name, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date,
       count(DISTINCT OrderDate) AS order_days, count(*) AS order_lines, CAST(sum(QuantityOrdered) AS BIGINT) AS quantity,
       CAST(round(sum(amount), 2) AS DOUBLE) AS Total
FROM fact GROUP BY CustomerID, Name ORDER BY CustomerID
