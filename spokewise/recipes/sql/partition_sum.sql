SELECT DISTINCT
    pay_month, pass_type,
    sum(money) OVER (PARTITION BY pay_month, pass_type)::DOUBLE AS revenue,
    sum(money) OVER (PARTITION BY pay_month)::DOUBLE AS month_revenue
FROM clean_passes
