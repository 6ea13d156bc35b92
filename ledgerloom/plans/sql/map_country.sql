SELECT * FROM map_country
