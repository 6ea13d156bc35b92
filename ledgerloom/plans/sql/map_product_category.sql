SELECT * FROM map_product_category
