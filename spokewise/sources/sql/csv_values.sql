-- One row per record and declared column: its text, and that text as a valid literal of the type or null.
SELECT
    record_id, kind, file_name, column_name,
    len(fields) - len(names) AS surplus_fields,
    fields[list_position(names, column_name)] AS field_text,
    CASE
        WHEN column_type = 'text' THEN nullif(nullif(field_text, ''), 'NA')
        WHEN column_type IN ('int', 'bigint') AND regexp_full_match(field_text, '[+-]?[0-9]+')
            THEN if(column_type = 'int', try_cast(field_text AS INT), try_cast(field_text AS BIGINT))::VARCHAR
        WHEN column_type IN ('money', 'double') AND regexp_full_match(field_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN if(column_type = 'money', try_cast(field_text AS DECIMAL(18, 2))::VARCHAR, field_text)
        WHEN column_type = 'time' AND regexp_full_match(field_text, if(
            kind = 'trips_quarterly',
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?',
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
        )) THEN (
            try_cast(field_text[:19] AS TIMESTAMP) - to_minutes(coalesce(
                if(field_text[20] = '-', -1, 1)
                    * (try_cast(field_text[21:22] AS INT) * 60 + try_cast(field_text[24:25] AS INT)),
                0
            ))
        )::VARCHAR
    END AS value
FROM csv_records
JOIN csv_headers USING (kind, header_line)
JOIN csv_columns USING (kind)
JOIN csv_lines ON line = record_text
