SELECT market, trip_payment_type, cell_x, cell_y, count(*) AS trips, max(trip_time) AS latest_trip
FROM (
    SELECT * FROM ordered_trips
    WHERE market IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY market ORDER BY trip_time DESC) <= 10000
)
JOIN trip_cells USING (place)
WHERE coupon_name IS NOT NULL
GROUP BY 1, 2, 3, 4
