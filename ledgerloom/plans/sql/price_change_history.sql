SELECT ProductName, ProductUnitPrice, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date,
       count(*) AS order_lines
FROM order_lines
WHERE ProductName IN (SELECT ProductName FROM order_lines GROUP BY 1 HAVING count(DISTINCT ProductUnitPrice) >= 2)
GROUP BY 1, 2 ORDER BY 1, 2
