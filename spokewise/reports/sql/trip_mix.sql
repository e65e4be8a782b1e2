SELECT
    trip_week AS time_dimension,
    trip_payment_type,
    count(*) AS trips,
    count(DISTINCT [user_id]) AS users,
    sum(count(*)) OVER (PARTITION BY trip_week)::BIGINT AS total_trips,
    trips / total_trips AS trip_share,
    list_position(['not captured', 'Free', 'Pass', 'Pay'], trip_payment_type) AS type_order
FROM clean_trips
WHERE market IS NOT NULL
GROUP BY 1, 2
