SELECT
    month_start AS time_dimension, pass_type, auto_renew, free_week, pay_periods, current_status,
    count(*) AS subscriptions,
    sum(revenue)::DOUBLE AS revenue,
    subscriptions / sum(count(*)) OVER (PARTITION BY month_start, pass_type) AS cohort_share
FROM exact_subscriptions
GROUP BY 1, 2, 3, 4, 5, 6
