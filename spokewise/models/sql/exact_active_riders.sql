-- The counts that the rider sketches estimate.
SELECT
    grain,
    date_trunc(grain, trip_date)::DATE AS time_dimension,
    grouping(market) = 1 AS all_markets,
    market,
    count(DISTINCT user_id) AS riders
FROM clean_trips JOIN grains ON user_id IS NOT NULL
GROUP BY grain, time_dimension, ROLLUP (market)
