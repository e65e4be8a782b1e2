SELECT order_id, user_id, join_date, user_city FROM clean_trips
