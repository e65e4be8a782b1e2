SELECT
    record_id,
    max(value) FILTER (column_name = 'order_id')::BIGINT AS order_id,
    max(value) FILTER (column_name = 'user_id')::BIGINT AS user_id,
    max(value) FILTER (column_name = 'local_time')::TIMESTAMP AS local_time,
    max(value) FILTER (column_name = 'start_city') AS start_city,
    max(value) FILTER (column_name = 'startlat')::DOUBLE AS startlat,
    max(value) FILTER (column_name = 'startlng')::DOUBLE AS startlng,
    max(value) FILTER (column_name = 'price')::DECIMAL(18, 2) AS price,
    max(value) FILTER (column_name = 'payment_method')::INT AS payment_method,
    max(value) FILTER (column_name = 'balance')::DECIMAL(18, 2) AS balance,
    max(value) FILTER (column_name = 'credit_balance')::DECIMAL(18, 2) AS credit_balance,
    max(value) FILTER (column_name = 'receipts')::DECIMAL(18, 2) AS receipts,
    max(value) FILTER (column_name = 'coupon_id')::BIGINT AS coupon_id,
    max(value) FILTER (column_name = 'coupon_type')::INT AS coupon_type,
    max(value) FILTER (column_name = 'coupon_name') AS coupon_name,
    max(value) FILTER (column_name = 'coupon_amount')::DECIMAL(18, 2) AS coupon_amount
FROM csv_values
WHERE kind IN ('trips_quarterly', 'trips_recent')
GROUP BY record_id
