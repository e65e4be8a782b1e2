SELECT
    market, start_day, start_hour,
    count(*) AS trips,
    count(DISTINCT [user_id]) AS riders,
    trips / sum(count(*)) OVER (PARTITION BY market) AS trip_share
FROM clean_trips
GROUP BY 1, 2, 3
