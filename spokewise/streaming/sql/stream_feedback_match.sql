SELECT id, grade, feedback_options, feedback_time, order_id, trip_time, market, startlat, startlng
FROM (SELECT DISTINCT * FROM raw_feedback WHERE grade IN (1, 2))
JOIN clean_trips ON order_id = orderno AND feedback_time BETWEEN trip_time AND trip_time + INTERVAL 24 HOUR
