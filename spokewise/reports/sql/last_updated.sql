SELECT max(trip_time) AS last_updated FROM clean_trips
