SELECT
    start_week AS time_dimension,
    greatest(orders, 1) AS total_trips,
    count(*) AS riders,
    sum(count(*)) OVER (PARTITION BY start_week)::BIGINT AS total_riders,
    riders / total_riders AS percent_riders
FROM member_orders
WHERE market IS NOT NULL
GROUP BY 1, 2
