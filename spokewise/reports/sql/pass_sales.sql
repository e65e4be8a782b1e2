SELECT
    week_start AS time_dimension,
    pass_type,
    count(*) AS passes,
    count(*) FILTER (paid_passes > 0) AS converted,
    count(DISTINCT [user_id]) AS users,
    sum(revenue)::DOUBLE AS revenue,
    sum(price)::DOUBLE AS full_price,
    sum(discount_price)::DOUBLE AS discounted_price
FROM exact_subscriptions
WHERE market IS NOT NULL
GROUP BY 1, 2
