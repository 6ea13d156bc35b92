SELECT * FROM (
  SELECT *, rank() OVER (PARTITION BY Year, Quarter ORDER BY Total DESC) AS CustomerRank FROM (
    SELECT 'Q' || quarter(OrderDate) AS Quarter, year(OrderDate) AS Year, CustomerID,
           CAST(round(sum(amount), 0) AS DOUBLE) AS Total
    FROM fact GROUP BY 1, 2, 3)
) WHERE CustomerRank <= 5 ORDER BY Year, Quarter, CustomerRank, CustomerID
