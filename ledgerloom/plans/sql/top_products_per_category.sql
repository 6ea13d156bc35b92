SELECT ProductCategory, ProductID, ProductName, CAST(round(exact, 2) AS DOUBLE) AS Total, CategoryRank FROM (
  SELECT *, rank() OVER (PARTITION BY ProductCategory ORDER BY exact DESC) AS CategoryRank
  FROM (SELECT ProductCategory, ProductID, ProductName, sum(amount) AS exact FROM fact GROUP BY 1, 2, 3))
WHERE CategoryRank <= 3 ORDER BY ProductCategory, CategoryRank, ProductID
