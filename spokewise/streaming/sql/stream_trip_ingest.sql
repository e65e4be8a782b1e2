SELECT
    order_id, user_id, trip_time, start_city, startlat, startlng, price, payment_method, balance, credit_balance,
    receipts, coupon_id, coupon_type, coupon_name, coupon_amount, trip_date, trip_week, trip_payment_type, market
FROM clean_trips
