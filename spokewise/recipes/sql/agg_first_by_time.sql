SELECT trip_week AS time_dimension, user_id, arg_min(trip_type, place) AS trip_type, count(*) AS trips
FROM trip_facts
WHERE market IS NOT NULL
GROUP BY ALL
