WITH marked AS (
    SELECT *, trip_time > lag(trip_time) OVER (PARTITION BY user_id ORDER BY place) + INTERVAL 60 MINUTE AS after_pause
    FROM trip_facts
    WHERE user_id IS NOT NULL
)
SELECT
    user_id, min(trip_time) AS session_start, max(trip_time) AS session_end,
    count(*) AS trips, sum(paid)::DOUBLE AS collected
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY place) AS outing FROM marked)
GROUP BY user_id, outing
