SELECT file_name, line_no, CAST(pos AS INTEGER) AS position, ProductName FROM order_lines
WHERE ProductName NOT IN (SELECT product_name FROM product_catalog)
