SELECT * FROM fact_order_detail WHERE OrderID <= 1000 ORDER BY OrderID
