WITH riding AS (
    SELECT
        user_id, count(*) AS trips, count(DISTINCT trip_date) AS active_days, max(trip_time) AS last_trip_time,
        sum(paid) AS paid
    FROM trip_facts
    GROUP BY user_id
), main AS (
    SELECT user_id, market AS main_market FROM clean_trips
    WHERE market IS NOT NULL
    GROUP BY user_id, market
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, market) = 1
)
SELECT
    u.user_id,
    join_date,
    market AS home_market,
    coalesce(trips, 0) AS trips,
    coalesce(active_days, 0) AS active_days,
    last_trip_time,
    main_market,
    coalesce(paid, 0)::DOUBLE AS trip_revenue,
    (SELECT coalesce(sum(money), 0) FROM clean_passes p WHERE p.user_id IS NOT DISTINCT FROM u.user_id)::DOUBLE
        AS pass_revenue,
    (SELECT avg(grade) FROM clean_feedback f WHERE f.user_id IS NOT DISTINCT FROM u.user_id AND grade BETWEEN 1 AND 5)
        AS mean_grade,
    (SELECT max(trip_date) FROM clean_trips) - last_trip_time::DATE > 28 AS lapsed
FROM clean_users u
LEFT JOIN riding r ON r.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN main m ON m.user_id IS NOT DISTINCT FROM u.user_id
