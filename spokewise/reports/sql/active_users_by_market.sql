WITH riding AS (
    SELECT market, trip_week, count(DISTINCT [user_id]) AS riders FROM clean_trips GROUP BY 1, 2
), registered AS (
    SELECT market, start_week, sum(count(*)) OVER (PARTITION BY market ORDER BY start_week)::BIGINT AS base
    FROM clean_users
    WHERE has_registered = 1 AND start_week IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    t.market,
    trip_week AS time_dimension,
    unnest(['inactive_users', 'active_users']) AS segment,
    unnest([base - riders, riders]) AS users
FROM riding t JOIN registered u ON start_week = trip_week AND u.market IS NOT DISTINCT FROM t.market
