WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY grain, date_trunc(grain, join_date)) AS users
    FROM cohort_members JOIN grains ON market IS NOT NULL
)
SELECT
    grain,
    date_trunc(grain, m.join_date)::DATE AS time_dimension,
    if(grain = 'month', date_diff('month', start_month, trip_month), (trip_week - start_week) // 7)::INT
        AS period_offset,
    count(DISTINCT [m.user_id]) AS riders,
    users,
    riders / users AS cohort_conversion
FROM members m
JOIN clean_trips t ON t.user_id IS NOT DISTINCT FROM m.user_id
WHERE period_offset BETWEEN 0 AND 13
GROUP BY 1, 2, 3, users
