-- The normalizing load restated in DuckDB over the raw export_lines table, as common table
-- expressions that the report statements in this folder select from. Ids are plain row_number
-- windows here: a single-node statement of what the Spark load computes in parallel.
WITH
lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS text
  FROM export_lines
),
data_lines AS (
  SELECT file_name, line_no, text, string_split(text, chr(9)) AS f
  FROM lines
  WHERE line_no <> 1 AND regexp_matches(text, '[^\pZ\t\n\x0B\f\r\x{85}]')
),
parsed AS (
  SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS field_count,
         f[1] AS Name, f[2] AS Address, f[3] AS City, f[4] AS Country, f[5] AS Region,
         f[6] AS ProductName, f[7] AS ProductCategory, f[8] AS ProductCategoryDescription,
         f[9] AS ProductUnitPrice, f[10] AS QuantityOrdered, f[11] AS OrderDate
  FROM data_lines
),
split_lists AS (
  SELECT *,
         string_split(ProductName, ';') AS l_name, string_split(ProductCategory, ';') AS l_cat,
         string_split(ProductCategoryDescription, ';') AS l_desc, string_split(ProductUnitPrice, ';') AS l_price,
         string_split(QuantityOrdered, ';') AS l_qty, string_split(OrderDate, ';') AS l_date
  FROM parsed WHERE field_count >= 11
),
kept AS (
  SELECT *, least(len(l_name), len(l_cat), len(l_desc), len(l_price), len(l_qty), len(l_date)) AS n
  FROM split_lists
),
judged AS (
  SELECT file_name, line_no, n,
    CASE
      WHEN NOT list_bool_and(list_transform(l_qty[1:n], lambda x: regexp_full_match(x, '[0-9]{1,9}'))) THEN 'bad_quantity'
      WHEN NOT list_bool_and(list_transform(l_price[1:n], lambda x: regexp_full_match(x, '[0-9]{1,10}(\.[0-9]+)?'))) THEN 'bad_price'
      WHEN NOT list_bool_and(list_transform(l_date[1:n], lambda x: regexp_full_match(x, '[0-9]{8}')
                                              AND try_strptime(x, '%Y%m%d') IS NOT NULL)) THEN 'bad_date'
    END AS reason
  FROM kept
),
rejects AS (
  SELECT file_name, line_no, 'field_count' AS reason FROM parsed WHERE field_count < 11
  UNION ALL
  SELECT file_name, line_no, reason FROM judged WHERE reason IS NOT NULL
),
accepted AS (
  SELECT k.*, regexp_replace(k.Name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS name_key
  FROM kept k JOIN judged j USING (file_name, line_no) WHERE j.reason IS NULL
),
named AS (
  SELECT *,
         CASE WHEN strpos(name_key, ' ') > 0 THEN name_key[1:strpos(name_key, ' ') - 1] ELSE name_key END AS FirstName,
         CASE WHEN strpos(name_key, ' ') > 0 THEN name_key[strpos(name_key, ' ') + 1:] ELSE '' END AS LastName
  FROM accepted
),
order_lines AS (
  SELECT file_name, line_no, pos, name_key,
         l_name[pos] AS ProductName, l_cat[pos] AS ProductCategory, l_desc[pos] AS ProductCategoryDescription,
         CAST(l_price[pos] AS DECIMAL(12, 2)) AS ProductUnitPrice, CAST(l_qty[pos] AS INTEGER) AS QuantityOrdered,
         CAST(strptime(l_date[pos], '%Y%m%d') AS DATE) AS OrderDate
  FROM (SELECT *, unnest(generate_series(1, n)) AS pos FROM named)
),
dim_region AS (
  SELECT row_number() OVER (ORDER BY Region) AS RegionID, Region FROM (SELECT DISTINCT Region FROM named)
),
map_region AS (SELECT Region, max(RegionID) AS RegionID FROM dim_region GROUP BY Region),
dim_country AS (
  SELECT row_number() OVER (ORDER BY Country, Region) AS CountryID, Country, RegionID
  FROM (SELECT DISTINCT Country, Region FROM named) JOIN map_region USING (Region)
),
map_country AS (SELECT Country, max(CountryID) AS CountryID FROM dim_country GROUP BY Country),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY FirstName, LastName, Address, City, Country) AS CustomerID,
         FirstName, LastName, Address, City, CountryID
  FROM (SELECT DISTINCT FirstName, LastName, Address, City, Country FROM named) JOIN map_country USING (Country)
),
map_customer AS (
  SELECT CASE WHEN LastName = '' THEN FirstName ELSE FirstName || ' ' || LastName END AS Name,
         max(CustomerID) AS CustomerID
  FROM dim_customer GROUP BY 1
),
dim_product_category AS (
  SELECT row_number() OVER (ORDER BY ProductCategory, ProductCategoryDescription) AS ProductCategoryID,
         ProductCategory, ProductCategoryDescription
  FROM (SELECT DISTINCT ProductCategory, ProductCategoryDescription FROM order_lines)
),
map_product_category AS (
  SELECT ProductCategory, max(ProductCategoryID) AS ProductCategoryID FROM dim_product_category GROUP BY 1
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY ProductName, ProductUnitPrice, ProductCategory) AS ProductID,
         ProductName, ProductUnitPrice, ProductCategoryID
  FROM (SELECT DISTINCT ProductName, ProductUnitPrice, ProductCategory FROM order_lines)
  JOIN map_product_category USING (ProductCategory)
),
map_product AS (SELECT ProductName, max(ProductID) AS ProductID FROM dim_product GROUP BY 1),
fact_order_detail AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no, pos) AS OrderID,
         c.CustomerID, p.ProductID, o.OrderDate, o.QuantityOrdered
  FROM order_lines o
  JOIN map_customer c ON c.Name = o.name_key
  JOIN map_product p USING (ProductName)
),
fact AS (
  SELECT f.*, p.ProductName, p.ProductUnitPrice, pc.ProductCategory,
         p.ProductUnitPrice * f.QuantityOrdered AS amount,
         cu.FirstName, cu.LastName, co.Country, r.Region, m.Name
  FROM fact_order_detail f
  JOIN dim_product p USING (ProductID)
  JOIN dim_product_category pc USING (ProductCategoryID)
  JOIN dim_customer cu USING (CustomerID)
  JOIN dim_country co USING (CountryID)
  JOIN dim_region r ON r.RegionID = co.RegionID
  JOIN map_customer m USING (CustomerID)
)
