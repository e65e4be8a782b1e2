SELECT
    trip_payment_type,
    count(*) AS trips,
    list_position(['not captured', 'Free', 'Pass', 'Pay'], trip_payment_type) AS type_order
FROM clean_trips
GROUP BY trip_payment_type
