SELECT * FROM (
  SELECT 'Region' AS dimension, Region AS natural_key, count(*) AS rows, max(RegionID) AS chosen_id FROM dim_region GROUP BY 2
  UNION ALL SELECT 'Country', Country, count(*), max(CountryID) FROM dim_country GROUP BY 2
  UNION ALL SELECT 'Customer', CASE WHEN LastName = '' THEN FirstName ELSE FirstName || ' ' || LastName END, count(*), max(CustomerID)
            FROM dim_customer GROUP BY 2
  UNION ALL SELECT 'ProductCategory', ProductCategory, count(*), max(ProductCategoryID) FROM dim_product_category GROUP BY 2
  UNION ALL SELECT 'Product', ProductName, count(*), max(ProductID) FROM dim_product GROUP BY 2
) WHERE rows >= 2 ORDER BY dimension, natural_key
