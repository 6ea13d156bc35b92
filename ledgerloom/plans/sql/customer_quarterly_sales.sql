SELECT 'Q' || quarter(OrderDate) AS Quarter, year(OrderDate) AS Year, CustomerID,
       CAST(round(sum(amount), 0) AS DOUBLE) AS Total
FROM fact GROUP BY 1, 2, 3 ORDER BY Year, Quarter, CustomerID
