SELECT * FROM (
  SELECT 'Customer' AS dimension, c.CustomerID AS id, m.Name AS natural_key, m.CustomerID AS shadowed_by
  FROM dim_customer c
  JOIN map_customer m ON m.Name = CASE WHEN c.LastName = '' THEN c.FirstName ELSE c.FirstName || ' ' || c.LastName END
  WHERE c.CustomerID NOT IN (SELECT CustomerID FROM fact_order_detail)
  UNION ALL
  SELECT 'Product', p.ProductID, p.ProductName, m.ProductID
  FROM dim_product p JOIN map_product m USING (ProductName)
  WHERE p.ProductID NOT IN (SELECT ProductID FROM fact_order_detail)
) ORDER BY dimension, id
