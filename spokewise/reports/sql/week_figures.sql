-- The headline measures for every week of a year back, to date and in full.
WITH events AS (
    SELECT 'users' AS source, download_date AS moment, 0 AS money FROM clean_users
    UNION ALL SELECT 'trips', trip_time, paid FROM trip_facts
    UNION ALL SELECT 'passes', pay_date::TIMESTAMP, money FROM clean_passes
), weeks AS (
    SELECT range::INT AS prior_weeks, unnest([false, true]) AS full_week FROM range(54)
), ranges AS (
    SELECT
        source, prior_weeks, full_week,
        latest - to_weeks(prior_weeks) AS anchor,
        date_trunc('week', anchor)::TIMESTAMP AS since,
        if(full_week AND (source = 'passes' OR anchor > since), since + INTERVAL 7 DAY, anchor) AS through
    FROM weeks, (SELECT source, max(moment) AS latest FROM events GROUP BY source)
)
SELECT
    prior_weeks,
    full_week,
    count(*) FILTER (e.source = 'users') AS downloads,
    count(*) FILTER (e.source = 'trips') AS trips,
    coalesce(sum(money), 0)::DOUBLE AS revenue
FROM weeks
LEFT JOIN ranges r USING (prior_weeks, full_week)
LEFT JOIN events e ON e.source = r.source AND moment BETWEEN since AND through
GROUP BY prior_weeks, full_week
