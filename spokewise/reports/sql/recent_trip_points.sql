SELECT order_id, trip_time, startlat, startlng, trip_payment_type, coupon_name
FROM clean_trips
WHERE contains(market, 'Miami')
QUALIFY rank() OVER (ORDER BY trip_time DESC) <= 10000 AND coupon_name IS NOT NULL
