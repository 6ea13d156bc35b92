SELECT field, count(*) FILTER (WHERE NOT regexp_matches(v, '[^\pZ\t\n\x0B\f\r\x{85}]')) AS empty_lines,
       count(*) FILTER (WHERE regexp_matches(v, '[^\pZ\t\n\x0B\f\r\x{85}]')
                        AND regexp_matches(v, '^[\pZ\t\n\x0B\f\r\x{85}]|[\pZ\t\n\x0B\f\r\x{85}]$')) AS padded_lines,
       coalesce(sum(CASE WHEN idx >= 6 THEN len(list_filter(string_split(v, ';'), lambda x: x = '')) ELSE 0 END), 0)::BIGINT
         AS empty_elements
FROM (SELECT unnest(['Name', 'Address', 'City', 'Country', 'Region', 'ProductName', 'ProductCategory',
                     'ProductCategoryDescription', 'ProductUnitPrice', 'QuantityOrdered', 'OrderDate']) AS field,
             unnest([Name, Address, City, Country, Region, ProductName, ProductCategory, ProductCategoryDescription,
                     ProductUnitPrice, QuantityOrdered, OrderDate]) AS v,
             unnest(range(1, 12)) AS idx
      FROM parsed WHERE field_count >= 11)
GROUP BY field
