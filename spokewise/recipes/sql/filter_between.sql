SELECT order_id, trip_time
FROM clean_trips
JOIN (SELECT max(trip_time) AS latest, max(trip_week)::TIMESTAMP AS monday FROM clean_trips)
    ON trip_time BETWEEN monday - INTERVAL 7 DAY AND if(latest > monday, monday, monday - INTERVAL 7 DAY)
