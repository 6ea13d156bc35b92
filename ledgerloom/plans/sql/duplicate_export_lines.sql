SELECT text AS value, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       min({'f': file_name, 'l': line_no}).f AS first_file_name, min({'f': file_name, 'l': line_no}).l AS first_line_no
FROM data_lines GROUP BY text HAVING count(*) >= 2 ORDER BY first_file_name, first_line_no
