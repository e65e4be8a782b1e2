-- The riders whose risk of lapsing is scored, and what they then did.
SELECT
    user_id,
    min(cutoff - trip_date) FILTER (trip_date <= cutoff)::INT AS idle_days,
    bool_and(trip_date <= cutoff) AS lapsed
FROM (SELECT user_id, trip_date, max(trip_date) OVER () - 28 AS cutoff FROM clean_trips)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING idle_days < 28
