SELECT
    market, trip_week AS time_dimension, coupon_name, trip_type,
    count(*) AS coupons_used,
    count(DISTINCT [user_id]) AS unique_users,
    sum(count(*)) OVER (PARTITION BY market, trip_week, coupon_name)::BIGINT AS total_coupons
FROM trip_facts
WHERE coupon_name <> 'NULL'
GROUP BY 1, 2, 3, 4
QUALIFY trip_week = max(trip_week) OVER ()
