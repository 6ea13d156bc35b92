SELECT * FROM (
  (SELECT 'export_only' AS side, * FROM (
     SELECT ProductName AS product_name, ProductUnitPrice AS unit_price, ProductCategory AS category
     FROM dim_product JOIN dim_product_category USING (ProductCategoryID)
     EXCEPT SELECT product_name, unit_price, category FROM product_catalog))
  UNION ALL
  (SELECT 'catalog_only', * FROM (
     SELECT product_name, unit_price, category FROM product_catalog
     EXCEPT SELECT ProductName, ProductUnitPrice, ProductCategory
     FROM dim_product JOIN dim_product_category USING (ProductCategoryID)))
) ORDER BY side, product_name, unit_price, category
