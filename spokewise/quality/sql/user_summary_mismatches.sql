WITH seen AS (
    SELECT user_id, count(DISTINCT order_id) AS orders, min(trip_date) AS seen_first, max(trip_date) AS seen_last
    FROM clean_trips
    GROUP BY user_id
)
SELECT
    user_id,
    CASE
        WHEN has_downloaded IS NULL THEN 'unknown_user'
        WHEN total_trips <> coalesce(orders, 0) THEN 'count_differs'
        WHEN first_trip IS DISTINCT FROM seen_first OR last_trip IS DISTINCT FROM seen_last THEN 'dates_differ'
    END AS issue,
    total_trips::BIGINT AS stated_trips,
    coalesce(orders, 0) AS seen_trips,
    first_trip AS stated_first,
    seen_first,
    last_trip AS stated_last,
    seen_last
FROM clean_users FULL JOIN seen USING (user_id)
WHERE user_id IS NOT NULL AND issue IS NOT NULL AND (has_downloaded IS NULL OR year(join_date) = 2018)
