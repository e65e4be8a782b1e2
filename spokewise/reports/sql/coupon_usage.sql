SELECT *, dense_rank() OVER (ORDER BY total_coupons, coupon_name)::INT AS coupon_order
FROM (
    SELECT
        trip_week AS time_dimension, coupon_name, trip_type,
        count(*) AS coupons_used,
        count(DISTINCT [user_id]) AS unique_users,
        sum(count(*)) OVER (PARTITION BY trip_week, coupon_name)::BIGINT AS total_coupons
    FROM trip_facts
    WHERE market IS NOT NULL AND coupon_name <> 'NULL'
    GROUP BY 1, 2, 3
    QUALIFY trip_week = max(trip_week) OVER ()
)
