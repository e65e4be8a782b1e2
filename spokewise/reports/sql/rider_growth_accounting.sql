WITH weeks AS (
    SELECT
        market,
        unnest(generate_series(min(trip_week), (SELECT max(trip_week) FROM clean_trips), INTERVAL 7 DAY))::DATE
            AS trip_week
    FROM clean_trips
    GROUP BY market
), states AS (
    SELECT
        w.market, trip_week,
        list_contains(ridden, trip_week) AS this_week,
        list_contains(ridden, trip_week - 7) AS week_before,
        list_min(ridden) = trip_week AS is_first
    FROM weeks w
    JOIN (SELECT market, list(DISTINCT trip_week) AS ridden FROM clean_trips GROUP BY market, user_id) r
        ON r.market IS NOT DISTINCT FROM w.market
)
SELECT
    market,
    trip_week,
    count(*) FILTER (this_week) AS riders,
    count(*) FILTER (is_first) AS new_riders,
    count(*) FILTER (this_week AND week_before) AS retained_riders,
    riders - new_riders - retained_riders AS returned_riders,
    count(*) FILTER (week_before AND NOT this_week) AS lost_riders
FROM states
GROUP BY 1, 2
