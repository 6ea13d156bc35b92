SELECT * FROM map_region
