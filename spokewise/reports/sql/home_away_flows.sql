SELECT
    trip_month,
    u.market AS home_market,
    t.market AS trip_market,
    count(*) AS trips,
    count(DISTINCT [t.user_id]) AS riders,
    sum(paid)::DOUBLE AS collected,
    trips / sum(count(*)) OVER (PARTITION BY trip_month, t.market) AS trip_share
FROM trip_facts t
LEFT JOIN clean_users u ON u.user_id IS NOT DISTINCT FROM t.user_id
GROUP BY 1, 2, 3
