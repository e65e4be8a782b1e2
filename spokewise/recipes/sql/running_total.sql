SELECT DISTINCT
    market, start_week,
    sum(has_registered) OVER (PARTITION BY market, start_week)::BIGINT AS registrations,
    sum(has_registered) OVER (PARTITION BY market ORDER BY start_week)::BIGINT AS registered_users
FROM clean_users
WHERE start_week IS NOT NULL
