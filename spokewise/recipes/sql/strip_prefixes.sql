SELECT DISTINCT kind, unnest(fields) AS heading, unnest(names) AS column_name
FROM csv_headers JOIN csv_lines ON line = header_line
