SELECT trip_week AS time_dimension, trip_type, count(*) AS trips
FROM (
    SELECT trip_week, first_value(trip_type) OVER (PARTITION BY user_id, trip_week ORDER BY place) AS trip_type
    FROM trip_facts
    WHERE market IS NOT NULL
)
GROUP BY 1, 2
