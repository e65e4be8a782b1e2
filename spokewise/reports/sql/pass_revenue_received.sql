SELECT
    market, pay_week, pass_type,
    count(*) FILTER (money > 0) AS payments,
    sum(money)::DOUBLE AS revenue,
    coalesce(sum(money) FILTER (is_renewal), 0)::DOUBLE AS renewal_revenue
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM clean_passes e
        WHERE e.user_id IS NOT DISTINCT FROM p.user_id AND e.pass_type = p.pass_type
            AND e.auto_renew IS NOT DISTINCT FROM p.auto_renew AND e.money > 0 AND e.pay_date < p.pay_date
    ) AS is_renewal
    FROM clean_passes p
)
GROUP BY 1, 2, 3
