SELECT selector, choice, row_number() OVER (PARTITION BY selector ORDER BY choice)::INT AS choice_order
FROM (
    SELECT 'home_market' AS selector, market AS choice FROM clean_users
    UNION SELECT 'trip_market', market FROM clean_trips
    UNION SELECT 'payment_type', trip_payment_type FROM clean_trips
    UNION SELECT 'coupon', coupon_name FROM clean_trips
)
WHERE choice IS NOT NULL
