SELECT order_id, trip_time FROM clean_trips QUALIFY rank() OVER (ORDER BY trip_time DESC) <= 10000
