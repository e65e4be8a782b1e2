-- The unquoted, trimmed fields of every distinct header and record.
SELECT line, [
    trim(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ' ' || chr(9))
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS fields
FROM (SELECT header_line AS line FROM csv_records UNION SELECT record_text FROM csv_records)
