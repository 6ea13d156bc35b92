SELECT ProductID, ProductName, quantity, CAST(round(exact, 2) AS DOUBLE) AS Total,
       rank() OVER (ORDER BY exact DESC) AS SalesRank
FROM (SELECT ProductID, ProductName, CAST(sum(QuantityOrdered) AS BIGINT) AS quantity, sum(amount) AS exact
      FROM fact GROUP BY ProductID, ProductName)
ORDER BY SalesRank, ProductID
