SELECT order_id, market, trip_payment_type FROM clean_trips WHERE market IS NOT NULL AND payment_method IN (0, 4)
