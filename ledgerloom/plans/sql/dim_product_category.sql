SELECT * FROM dim_product_category
