SELECT file_name, physical_lines, data_lines, blank_lines, coalesce(rejected_lines, 0) AS rejected_lines,
       coalesce(order_lines, 0) AS order_lines, first_order_date, last_order_date, crlf
FROM (SELECT file_name, count(*) AS physical_lines,
             count(*) FILTER (WHERE line_no <> 1 AND NOT regexp_matches(text, '[^\pZ\t\n\x0B\f\r\x{85}]')) AS blank_lines,
             count(*) FILTER (WHERE line_no <> 1 AND regexp_matches(text, '[^\pZ\t\n\x0B\f\r\x{85}]')) AS data_lines,
             bool_or(suffix(value, chr(13))) AS crlf
      FROM (SELECT file_name, line_no, value,
                   CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS text FROM export_lines)
      GROUP BY 1)
LEFT JOIN (SELECT file_name, count(*) AS rejected_lines FROM rejects GROUP BY 1) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS order_lines, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date
           FROM order_lines GROUP BY 1) USING (file_name)
ORDER BY file_name
