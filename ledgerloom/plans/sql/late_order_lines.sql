SELECT file_name, count(*) AS late_lines, min(OrderDate) AS earliest_order_date,
       CAST(max(datediff('day', OrderDate, period_start)) AS INTEGER) AS max_days_late
FROM order_lines JOIN (SELECT file_name, min(period_start) AS period_start FROM export_manifest GROUP BY 1) USING (file_name)
WHERE OrderDate < period_start GROUP BY file_name ORDER BY file_name
