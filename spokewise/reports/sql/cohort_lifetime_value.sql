WITH months AS (
    SELECT
        market, start_month, count(*) AS users,
        unnest(generate_series(0, date_diff('month', start_month, (SELECT max(trip_month) FROM clean_trips))))::INT
            AS month_offset
    FROM cohort_members
    GROUP BY market, start_month
), spending AS (
    SELECT market, start_month, date_diff('month', start_month, paid_in) AS month_offset, on_trips, on_passes
    FROM (
        SELECT user_id, trip_month AS paid_in, paid AS on_trips, 0 AS on_passes FROM trip_facts
        UNION ALL SELECT user_id, pay_month, 0, money FROM clean_passes
    ) s
    JOIN cohort_members m ON m.user_id IS NOT DISTINCT FROM s.user_id
)
SELECT
    m.market, m.start_month, m.month_offset, users,
    coalesce(sum(on_trips) FILTER (s.month_offset = m.month_offset), 0)::DOUBLE AS trip_revenue,
    coalesce(sum(on_passes) FILTER (s.month_offset = m.month_offset), 0)::DOUBLE AS pass_revenue,
    coalesce(sum(on_trips + on_passes), 0)::DOUBLE / users AS value_per_user
FROM months m
LEFT JOIN spending s ON s.market IS NOT DISTINCT FROM m.market AND s.start_month = m.start_month
    AND s.month_offset BETWEEN 0 AND m.month_offset
GROUP BY 1, 2, 3, 4
