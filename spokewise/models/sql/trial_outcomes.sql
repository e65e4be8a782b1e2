-- The trials whose chance of converting is scored, and whether they did.
SELECT
    user_id, pass_type, day_start,
    CASE WHEN day_start < '2018-06-01' THEN 'train' WHEN day_start <= '2018-07-31' THEN 'test' ELSE 'recent' END
        AS split_name,
    (SELECT count(*) FROM clean_trips t WHERE t.user_id = s.user_id AND trip_date BETWEEN day_start AND day_start + 6)
        AS trial_trips,
    paid_passes > 0 AS converted
FROM exact_subscriptions s
WHERE auto_renew = 'Yes' AND free_week = 'Yes' AND user_id IS NOT NULL AND day_start IS NOT NULL
