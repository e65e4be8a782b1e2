-- The markets and days that are forecast, with their actual and their naive counts.
WITH days AS (
    SELECT market, first_day + step::INT AS ride_date, first_day - 7 + step::INT % 7 AS naive_date
    FROM range(14) steps(step), (
        SELECT DISTINCT market, max(trip_date) OVER () - 14 AS first_day FROM clean_trips QUALIFY trip_date < first_day
    )
    WHERE market IS NOT NULL
)
SELECT
    market, ride_date,
    count(*) FILTER (trip_date = ride_date) AS actual_trips,
    count(*) FILTER (trip_date = naive_date) AS naive_trips
FROM days JOIN clean_trips USING (market)
GROUP BY 1, 2
