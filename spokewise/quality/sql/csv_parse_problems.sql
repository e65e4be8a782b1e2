SELECT record_id, file_name, 'bad_value' AS problem, column_name, field_text
FROM csv_values
WHERE value IS NULL AND field_text NOT IN ('', 'NA', 'NULL')
UNION
SELECT record_id, file_name, if(surplus_fields < 0, 'too_few_fields', 'too_many_fields'), NULL, NULL
FROM csv_values
WHERE surplus_fields <> 0
