SELECT * FROM cohort_retention WHERE period_offset <= 13
