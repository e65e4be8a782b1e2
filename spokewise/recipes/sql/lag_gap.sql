SELECT
    order_id, user_id, trip_time,
    lag(trip_time) OVER (PARTITION BY user_id ORDER BY place) AS previous_time,
    time_since_last_trip
FROM ordered_trips
