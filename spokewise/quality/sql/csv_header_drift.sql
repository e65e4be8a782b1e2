SELECT
    kind, file_name, header_line, record_count,
    len(names)::INT AS column_count,
    array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(names, n)]), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])), ',')
        AS extra_columns,
    array_to_string(list_sort(list_distinct([n FOR n, i IN names IF list_position(names, n) < i])), ',')
        AS clashing_columns
FROM (
    SELECT
        kind, file_name, header_line, count(*) AS record_count,
        coalesce((SELECT list(column_name) FROM csv_columns c WHERE c.kind = r.kind), []) AS expected
    FROM csv_records r
    GROUP BY 1, 2, 3
)
JOIN csv_headers USING (kind, header_line)
