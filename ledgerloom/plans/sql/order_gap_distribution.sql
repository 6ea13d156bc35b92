SELECT CAST(gap AS INTEGER) AS gap_days, count(*) AS gaps, count(DISTINCT CustomerID) AS customers FROM (
  SELECT CustomerID, datediff('day', lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate), OrderDate) AS gap
  FROM (SELECT DISTINCT CustomerID, OrderDate FROM fact_order_detail))
WHERE gap IS NOT NULL GROUP BY 1 ORDER BY 1
