SELECT
    record_id,
    max(value) FILTER (column_name = 'userid')::BIGINT AS userid,
    max(value) FILTER (column_name = 'createtime')::TIMESTAMP AS createtime,
    max(value) FILTER (column_name = 'state')::INT AS state,
    max(value) FILTER (column_name = 'is_bind_card')::INT AS is_bind_card,
    max(value) FILTER (column_name = 'user_city') AS user_city,
    max(value) FILTER (column_name = 'total_trips')::INT AS total_trips,
    max(value) FILTER (column_name = 'first_trip')::TIMESTAMP AS first_trip,
    max(value) FILTER (column_name = 'last_trip')::TIMESTAMP AS last_trip,
    max(value) FILTER (column_name = 'bindtime')::TIMESTAMP AS bindtime,
    max(value) FILTER (column_name = 'lasttime')::TIMESTAMP AS lasttime,
    max(value) FILTER (column_name = 'last_usedtime')::TIMESTAMP AS last_usedtime
FROM csv_values
WHERE kind = 'users'
GROUP BY record_id
