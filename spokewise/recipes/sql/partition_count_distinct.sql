SELECT DISTINCT
    trip_week, trip_payment_type,
    count(DISTINCT [user_id]) OVER (PARTITION BY trip_week, trip_payment_type) AS riders,
    count(DISTINCT [user_id]) OVER (PARTITION BY trip_week) AS week_riders
FROM clean_trips
