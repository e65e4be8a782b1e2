SELECT downloads FROM week_figures WHERE prior_weeks = 0 AND NOT full_week
