SELECT
    market,
    date_trunc('hour', trip_time) AS hour_start,
    count(*) AS trips,
    count(DISTINCT [user_id]) AS riders,
    sum(paid)::DOUBLE AS collected
FROM trip_facts
GROUP BY 1, 2
