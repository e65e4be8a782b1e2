SELECT market, min(trip_time) AS first_trip, max(trip_time) AS latest_trip, max(price) AS top_price
FROM clean_trips
GROUP BY ALL
