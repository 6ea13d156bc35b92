SELECT (cq // 4) || '-Q' || (cq % 4 + 1) AS cohort, CAST(q - cq AS INTEGER) AS quarter_offset,
       count(*) AS active_customers, any_value(cohort_size) AS cohort_size
FROM (SELECT DISTINCT CustomerID, year(OrderDate) * 4 + quarter(OrderDate) - 1 AS q FROM fact_order_detail)
JOIN (SELECT CustomerID, min(year(OrderDate) * 4 + quarter(OrderDate) - 1) AS cq FROM fact_order_detail GROUP BY 1) USING (CustomerID)
JOIN (SELECT cq, count(*) AS cohort_size FROM (
        SELECT CustomerID, min(year(OrderDate) * 4 + quarter(OrderDate) - 1) AS cq FROM fact_order_detail GROUP BY 1) GROUP BY 1)
  USING (cq)
GROUP BY cq, q ORDER BY cohort, quarter_offset
