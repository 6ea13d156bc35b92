SELECT Month, Total, rank() OVER (ORDER BY Total DESC) AS TotalRank FROM (
  SELECT monthname(OrderDate) AS Month, CAST(sum(round(amount, 0)) AS DOUBLE) AS Total FROM fact GROUP BY 1)
ORDER BY TotalRank, Month
