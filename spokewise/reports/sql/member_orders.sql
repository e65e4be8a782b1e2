-- Cohort members with the number of distinct orders among their trips.
SELECT
    *,
    (SELECT count(DISTINCT [order_id]) FROM clean_trips t WHERE t.user_id IS NOT DISTINCT FROM m.user_id) AS orders
FROM cohort_members m
