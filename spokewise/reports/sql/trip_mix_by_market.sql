SELECT
    market,
    trip_week AS time_dimension,
    trip_payment_type,
    count(*) AS trips,
    count(DISTINCT [user_id]) AS users,
    sum(count(*)) OVER (PARTITION BY market, trip_week)::BIGINT AS total_trips,
    trips / total_trips AS trip_share
FROM clean_trips
GROUP BY 1, 2, 3
