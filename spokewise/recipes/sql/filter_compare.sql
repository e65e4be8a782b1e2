SELECT user_id, join_date FROM cohort_members
