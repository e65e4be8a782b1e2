SELECT order_id, user_id, trip_time, trip_type FROM trip_facts
