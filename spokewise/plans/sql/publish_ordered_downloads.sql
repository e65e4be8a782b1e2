WITH listed AS (
    SELECT 'trip_mix_by_market' AS report, *, total_trips AS total,
        row_number() OVER (ORDER BY total_trips DESC, market, time_dimension, trip_payment_type) AS record_no
    FROM trip_mix_by_market
    UNION ALL BY NAME
    SELECT 'coupon_usage_by_market' AS report, *, total_coupons AS total,
        row_number() OVER (ORDER BY total_coupons, market, time_dimension, coupon_name, trip_type) AS record_no
    FROM coupon_usage_by_market
    UNION ALL BY NAME
    SELECT 'recent_trip_points' AS report, *,
        row_number() OVER (ORDER BY trip_time DESC, order_id, startlat, startlng, coupon_name) AS record_no
    FROM recent_trip_points
    WHERE contains(coupon_name, 'NULL') AND contains(trip_payment_type, 'Pay')
)
-- In the files, the text NA cannot be told from a null.
SELECT
    report, record_no, nullif(market, 'NA') AS market, time_dimension, trip_payment_type,
    nullif(coupon_name, 'NA') AS coupon_name, trip_type, order_id, trip_time, total
FROM listed
