-- What riders are clustered by.
SELECT
    user_id,
    count(*) AS trips,
    ((SELECT max(trip_date) FROM clean_trips) - max(trip_date))::INT AS idle_days,
    count(*) FILTER (start_day IN (6, 7)) / trips AS weekend_share,
    count(*) FILTER (trip_payment_type = 'Pass') / trips AS pass_share
FROM clean_trips
WHERE user_id IS NOT NULL
GROUP BY user_id
