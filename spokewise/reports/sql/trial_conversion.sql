SELECT
    week_start AS time_dimension,
    count(*) AS passes,
    count(*) FILTER (paid_passes > 0) AS converted,
    count(*) FILTER (paid_passes = 0) AS non_converts,
    converted / count(*) AS conversion_rate
FROM exact_subscriptions
WHERE market IS NOT NULL AND auto_renew = 'Yes' AND free_week = 'Yes'
GROUP BY 1
