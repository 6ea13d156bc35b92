, inc_region AS (
  SELECT row_number() OVER (ORDER BY ff, Region) AS RegionID, Region, ff
  FROM (SELECT Region, min(file_name) AS ff FROM named GROUP BY 1)
),
inc_country AS (
  SELECT row_number() OVER (ORDER BY ff, Country, Region) AS CountryID, Country, Region, ff
  FROM (SELECT Country, Region, min(file_name) AS ff FROM named GROUP BY 1, 2)
),
inc_customer AS (
  SELECT row_number() OVER (ORDER BY ff, FirstName, LastName, Address, City, Country) AS CustomerID,
         FirstName, LastName, Address, City, Country, ff,
         CASE WHEN LastName = '' THEN FirstName ELSE FirstName || ' ' || LastName END AS Name
  FROM (SELECT FirstName, LastName, Address, City, Country, min(file_name) AS ff FROM named GROUP BY 1, 2, 3, 4, 5)
),
inc_category AS (
  SELECT row_number() OVER (ORDER BY ff, ProductCategory, ProductCategoryDescription) AS ProductCategoryID,
         ProductCategory, ProductCategoryDescription, ff
  FROM (SELECT ProductCategory, ProductCategoryDescription, min(file_name) AS ff FROM order_lines GROUP BY 1, 2)
),
inc_product AS (
  SELECT row_number() OVER (ORDER BY ff, ProductName, ProductUnitPrice, ProductCategory) AS ProductID,
         ProductName, ProductUnitPrice, ProductCategory, ff,
         (SELECT max(c.ProductCategoryID) FROM inc_category c WHERE c.ProductCategory = p.ProductCategory AND c.ff <= p.ff)
           AS ProductCategoryID
  FROM (SELECT ProductName, ProductUnitPrice, ProductCategory, min(file_name) AS ff FROM order_lines GROUP BY 1, 2, 3) p
),
inc_fact AS (
  SELECT row_number() OVER (ORDER BY o.file_name, o.line_no, o.pos) AS OrderID,
         (SELECT max(c.CustomerID) FROM inc_customer c WHERE c.Name = o.name_key AND c.ff <= o.file_name) AS CustomerID,
         (SELECT max(p.ProductID) FROM inc_product p WHERE p.ProductName = o.ProductName AND p.ff <= o.file_name) AS ProductID,
         o.OrderDate, o.QuantityOrdered, o.file_name
  FROM order_lines o
)
