SELECT
    start_month AS time_dimension,
    orders AS total_trips,
    count(*) AS riders,
    sum(count(*)) OVER (PARTITION BY start_month)::BIGINT AS total_riders,
    riders / total_riders AS percent_riders
FROM member_orders
WHERE market IS NOT NULL
GROUP BY 1, 2
QUALIFY orders <= 20
