SELECT market, trip_month, count(*) AS trips
FROM clean_trips
WHERE trip_month = (SELECT max(trip_month) FROM clean_trips)
GROUP BY ALL
