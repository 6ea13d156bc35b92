SELECT (SELECT Name FROM map_customer WHERE CustomerID = 1) AS Name, ProductName, OrderDate,
       CAST(ProductUnitPrice AS DOUBLE) AS ProductUnitPrice, QuantityOrdered, CAST(round(amount, 2) AS DOUBLE) AS Total
FROM fact WHERE CustomerID = 1 ORDER BY OrderID
