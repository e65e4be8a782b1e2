SELECT * FROM week_figures
WHERE prior_weeks <= (SELECT (max(trip_week) - min(trip_week)) // 7 FROM clean_trips)
