-- The curated trips with their place in trip order and the first extract that brought each.
WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY local_time, order_id, user_id, start_city, startlat, startlng, price, payment_method,
            balance, credit_balance, receipts, coupon_id, coupon_type, coupon_name, coupon_amount
    ) AS place
    FROM (
        SELECT * EXCLUDE (extract_no), min(extract_no) AS first_extract
        FROM raw_trips
        WHERE year(local_time) = 2018
        GROUP BY ALL
    )
)
SELECT
    order_id, t.user_id, local_time AS trip_time, start_city, startlat, startlng, price, payment_method,
    balance, credit_balance, receipts, coupon_id, coupon_type, coupon_name, coupon_amount,
    hour(local_time)::INT AS start_hour,
    isodow(local_time)::INT AS start_day,
    week(local_time)::INT AS trip_iso_week,
    date_trunc('week', local_time)::DATE AS trip_week,
    date_trunc('month', local_time)::DATE AS trip_month,
    date_trunc('year', local_time)::DATE AS trip_year,
    local_time::DATE AS trip_date,
    CASE
        WHEN payment_method IS NULL THEN 'not captured'
        WHEN payment_method = 0 THEN 'Free'
        WHEN payment_method = 4 THEN 'Pass'
        ELSE 'Pay'
    END AS trip_payment_type,
    join_date,
    CASE WHEN has_downloaded = 1 THEN coalesce(user_city, 'None') END AS user_city,
    (trip_date - join_date)::INT AS time_since_join,
    (trip_date - lag(local_time::DATE) OVER (PARTITION BY t.user_id ORDER BY place))::INT AS time_since_last_trip,
    m.market,
    place,
    first_extract
FROM placed t
LEFT JOIN clean_users u ON u.user_id IS NOT DISTINCT FROM t.user_id
LEFT JOIN clean_market_map m ON city = start_city
