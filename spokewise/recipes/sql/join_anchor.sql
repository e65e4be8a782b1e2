SELECT
    order_id, trip_time,
    (epoch_us(max(trip_time) OVER ()) - epoch_us(trip_time)) // 1000000 AS seconds_before_latest
FROM clean_trips
QUALIFY trip_time >= max(trip_time) OVER () - INTERVAL 7 DAY
