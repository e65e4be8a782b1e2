WITH events AS (
    SELECT market, start_week AS week_start, has_registered FROM clean_users
    UNION ALL BY NAME SELECT market, trip_week AS week_start, [user_id] AS rider, paid FROM trip_facts
    UNION ALL BY NAME SELECT market, pay_week AS week_start, money FROM clean_passes
    UNION ALL BY NAME SELECT market, date_trunc('week', feedback_date)::DATE AS week_start, grade FROM clean_feedback
), weeks AS (
    SELECT
        market, week_start,
        count(has_registered) AS downloads,
        count(*) FILTER (has_registered = 1) AS registrations,
        count(rider) AS trips,
        count(DISTINCT rider) AS riders,
        coalesce(sum(paid), 0)::DOUBLE AS trip_revenue,
        coalesce(sum(money), 0)::DOUBLE AS pass_revenue,
        avg(grade) FILTER (grade BETWEEN 1 AND 5) AS mean_grade
    FROM events
    WHERE week_start IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.*, (w.trips - p.trips) / nullif(p.trips, 0) AS trip_growth
FROM weeks w
LEFT JOIN weeks p ON p.market IS NOT DISTINCT FROM w.market AND p.week_start = w.week_start - 7
