SELECT CustomerID, FirstName, LastName, Country,
       coalesce(best.OrderDate, first_date) AS OrderDate, best.PreviousOrderDate AS PreviousOrderDate,
       CAST(best.gap AS DOUBLE) AS MaxDaysWithoutOrder
FROM (
  SELECT CustomerID, min(OrderDate) AS first_date,
         arg_max({'OrderDate': OrderDate, 'PreviousOrderDate': prev, 'gap': gap}, (gap, -epoch(OrderDate)))
           FILTER (WHERE gap IS NOT NULL) AS best
  FROM (
    SELECT CustomerID, OrderDate, lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate) AS prev,
           datediff('day', lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate), OrderDate) AS gap
    FROM (SELECT DISTINCT CustomerID, OrderDate FROM fact_order_detail))
  GROUP BY CustomerID
) JOIN dim_customer USING (CustomerID) JOIN dim_country USING (CountryID)
ORDER BY MaxDaysWithoutOrder DESC NULLS LAST, CustomerID DESC
