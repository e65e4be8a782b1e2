SELECT market, trip_week AS time_dimension, trip_type, count(*) AS trips
FROM (
    SELECT
        market, trip_week,
        first_value(trip_type) OVER (PARTITION BY user_id, market, trip_week ORDER BY place) AS trip_type
    FROM trip_facts
)
GROUP BY 1, 2, 3
