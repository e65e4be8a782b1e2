SELECT
    user_id, count(*) OVER (PARTITION BY user_id) AS trips, trip_time AS last_trip_time,
    time_since_join, time_since_last_trip, trip_type
FROM trip_facts
QUALIFY place = max(place) OVER (PARTITION BY user_id)
