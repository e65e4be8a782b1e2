SELECT user_id, start_week, nullif(orders, 0) AS orders FROM member_orders
