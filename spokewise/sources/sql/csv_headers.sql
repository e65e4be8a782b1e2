-- The column names that each header stands for.
SELECT kind, header_line, [
    if(kind = 'feedback' AND name IN ('options', 'comment', 'time'), 'feedback_' || name, name)
    FOR name IN [
        if(kind = 'passes' AND field LIKE 'arw.%', 'arw_', '') || field[strpos(field, '.') + 1:] FOR field IN fields
    ]
] AS names
FROM (SELECT DISTINCT kind, header_line FROM csv_records)
JOIN csv_lines ON line = header_line
