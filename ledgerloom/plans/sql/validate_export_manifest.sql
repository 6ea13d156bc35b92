SELECT file_name, m.file_name IS NOT NULL AS listed, d.file_name IS NOT NULL AS delivered, m.declared_lines,
       d.arrived_lines,
       CASE WHEN d.file_name IS NULL THEN 'missing' WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN m.declared_lines IS NULL THEN 'undeclared' WHEN d.arrived_lines < m.declared_lines THEN 'short'
            WHEN d.arrived_lines > m.declared_lines THEN 'long' ELSE 'ok' END AS status
FROM (SELECT file_name, max(declared_lines) AS declared_lines FROM export_manifest GROUP BY 1) m
FULL JOIN (SELECT l.file_name, count(p.file_name) AS arrived_lines FROM (SELECT DISTINCT file_name FROM export_lines) l
           LEFT JOIN parsed p USING (file_name) GROUP BY 1) d USING (file_name)
ORDER BY file_name
