-- All waits between trips, whose quantiles are estimated.
SELECT market, trip_month, list(gap ORDER BY gap) AS seconds
FROM (
    SELECT
        market, trip_month,
        (epoch_us(trip_time) - lag(epoch_us(trip_time)) OVER (PARTITION BY user_id ORDER BY place)) // 1000000 AS gap
    FROM ordered_trips
    WHERE user_id IS NOT NULL
)
WHERE gap IS NOT NULL
GROUP BY 1, 2
