SELECT
    record_id,
    max(value) FILTER (column_name = 'user_id')::BIGINT AS user_id,
    max(value) FILTER (column_name = 'title') AS title,
    max(value) FILTER (column_name = 'content') AS content,
    max(value) FILTER (column_name = 'auto_type')::INT AS auto_type,
    max(value) FILTER (column_name = 'freeweek')::INT AS freeweek,
    max(value) FILTER (column_name = 'status')::INT AS status,
    max(value) FILTER (column_name = 'create_time')::TIMESTAMP AS create_time,
    max(value) FILTER (column_name = 'start_time')::TIMESTAMP AS start_time,
    max(value) FILTER (column_name = 'end_time')::TIMESTAMP AS end_time,
    max(value) FILTER (column_name = 'update_time')::TIMESTAMP AS update_time,
    max(value) FILTER (column_name = 'payment_time')::TIMESTAMP AS payment_time,
    max(value) FILTER (column_name = 'price')::DECIMAL(18, 2) AS price,
    max(value) FILTER (column_name = 'discount_price')::DECIMAL(18, 2) AS discount_price,
    max(value) FILTER (column_name = 'money')::DECIMAL(18, 2) AS money,
    max(value) FILTER (column_name = 'arw_pass_id')::BIGINT AS arw_pass_id,
    max(value) FILTER (column_name = 'arw_policy_id')::BIGINT AS arw_policy_id,
    max(value) FILTER (column_name = 'arw_run_count')::INT AS arw_run_count,
    max(value) FILTER (column_name = 'arw_status')::INT AS arw_status
FROM csv_values
WHERE kind = 'passes'
GROUP BY record_id
