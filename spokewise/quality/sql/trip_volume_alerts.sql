WITH counted AS (
    SELECT market, trip_date, count(*) AS trips FROM clean_trips GROUP BY 1, 2
), calendar AS (
    SELECT
        market, unnest(range(min(trip_date), (SELECT max(trip_date) FROM counted), INTERVAL 1 DAY))::DATE AS ride_date
    FROM counted
    GROUP BY market
), days AS (
    SELECT d.market, ride_date, coalesce(trips, 0) AS trips
    FROM calendar d LEFT JOIN counted c ON c.market IS NOT DISTINCT FROM d.market AND trip_date = ride_date
), compared AS (
    SELECT d.*, CASE WHEN count(e.trips) = 4 THEN median(e.trips) END AS usual_trips
    FROM days d
    LEFT JOIN days e ON e.market IS NOT DISTINCT FROM d.market AND d.ride_date - e.ride_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN usual_trips IS NULL OR usual_trips < 20 THEN 'unrated'
    WHEN trips < usual_trips / 2 THEN 'drop'
    WHEN trips > usual_trips * 2 THEN 'spike'
    ELSE 'normal'
END AS volume_state
FROM compared
