SELECT
    time_frame,
    unnest(['Downloads', 'Trips', 'Revenue']) AS measure,
    unnest([downloads::DOUBLE, trips::DOUBLE, revenue]) AS value
FROM week_figures
JOIN (VALUES ('WTD', 0, false), ('PWTD', 1, false), ('PW', 1, true)) frames(time_frame, prior_weeks, full_week)
    USING (prior_weeks, full_week)
