SELECT
    order_id,
    count(*) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
        if(count(DISTINCT [trip_time]) > 1, 'local_time', NULL),
        if(count(DISTINCT [start_city]) > 1, 'start_city', NULL),
        if(count(DISTINCT [startlat]) > 1, 'startlat', NULL),
        if(count(DISTINCT [startlng]) > 1, 'startlng', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
        if(count(DISTINCT [balance]) > 1, 'balance', NULL),
        if(count(DISTINCT [credit_balance]) > 1, 'credit_balance', NULL),
        if(count(DISTINCT [receipts]) > 1, 'receipts', NULL),
        if(count(DISTINCT [coupon_id]) > 1, 'coupon_id', NULL),
        if(count(DISTINCT [coupon_type]) > 1, 'coupon_type', NULL),
        if(count(DISTINCT [coupon_name]) > 1, 'coupon_name', NULL),
        if(count(DISTINCT [coupon_amount]) > 1, 'coupon_amount', NULL)
    ) AS changed_columns,
    min(paid)::DOUBLE AS collected_min,
    max(paid)::DOUBLE AS collected_max,
    sum(paid)::DOUBLE AS collected_sum
FROM trip_facts
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING versions > 1
