SELECT Name, CAST(round(sum(amount), 2) AS DOUBLE) AS Total FROM fact WHERE CustomerID = 1 GROUP BY Name
