SELECT DISTINCT
    trip_week, trip_date,
    count(*) OVER (PARTITION BY trip_date) AS trips,
    count(*) OVER (PARTITION BY trip_week) AS week_trips
FROM clean_trips
