SELECT
    record_id,
    max(value) FILTER (column_name = 'id')::BIGINT AS id,
    max(value) FILTER (column_name = 'userid')::BIGINT AS userid,
    max(value) FILTER (column_name = 'orderno')::BIGINT AS orderno,
    max(value) FILTER (column_name = 'grade')::INT AS grade,
    max(value) FILTER (column_name = 'feedback_options') AS feedback_options,
    max(value) FILTER (column_name = 'feedback_comment') AS feedback_comment,
    max(value) FILTER (column_name = 'feedback_time')::TIMESTAMP AS feedback_time
FROM csv_values
WHERE kind = 'feedback'
GROUP BY record_id
