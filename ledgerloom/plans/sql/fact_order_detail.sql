SELECT * FROM fact_order_detail
