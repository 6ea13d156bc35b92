SELECT CustomerID, CAST(datediff('day', max(OrderDate), (SELECT max(OrderDate) FROM fact_order_detail)) AS INTEGER) AS recency_days,
       count(DISTINCT OrderDate) AS frequency, CAST(round(sum(amount), 2) AS DOUBLE) AS monetary
FROM fact GROUP BY CustomerID ORDER BY CustomerID
