SELECT * FROM map_customer
