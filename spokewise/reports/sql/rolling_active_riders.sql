WITH days AS (
    SELECT
        market,
        unnest(generate_series(min(trip_date), (SELECT max(trip_date) FROM clean_trips), INTERVAL 1 DAY))::DATE
            AS ride_date
    FROM clean_trips
    GROUP BY market
)
SELECT
    d.market,
    ride_date,
    count(DISTINCT [user_id]) FILTER (trip_date = ride_date) AS riders_1d,
    count(DISTINCT [user_id]) FILTER (trip_date > ride_date - 7) AS riders_7d,
    count(DISTINCT [user_id]) FILTER (trip_date IS NOT NULL) AS riders_28d,
    riders_1d / nullif(riders_28d, 0) AS stickiness
FROM days d
LEFT JOIN clean_trips t ON t.market IS NOT DISTINCT FROM d.market AND trip_date BETWEEN ride_date - 27 AND ride_date
GROUP BY 1, 2
