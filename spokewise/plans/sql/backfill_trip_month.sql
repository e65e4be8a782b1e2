SELECT
    trip_month,
    count(*) AS trips,
    count(DISTINCT [user_id]) AS riders,
    sum(paid)::DOUBLE AS collected,
    coalesce(sum(time_since_last_trip), 0)::BIGINT AS gap_days,
    trip_month = '2018-06-01' AS rebuilt
FROM (
    SELECT * FROM earlier_trips WHERE trip_month <> '2018-06-01'
    UNION ALL SELECT * FROM trip_facts WHERE trip_month = '2018-06-01'
)
GROUP BY trip_month
