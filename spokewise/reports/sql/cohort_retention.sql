SELECT
    start_week AS time_dimension,
    ((trip_week - start_week) // 7)::INT AS period_offset,
    count(DISTINCT [m.user_id]) AS riders,
    users,
    riders / users AS cohort_conversion
FROM (SELECT *, count(*) OVER (PARTITION BY start_week) AS users FROM cohort_members WHERE market IS NOT NULL) m
JOIN clean_trips t ON t.user_id IS NOT DISTINCT FROM m.user_id AND trip_week >= start_week
GROUP BY 1, 2, users
