SELECT * FROM map_product
