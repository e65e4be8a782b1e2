SELECT
    abs(p.user_id) AS user_id,
    user_city,
    start_time::DATE AS start_date,
    end_time::DATE AS end_date,
    create_time,
    payment_time::DATE AS pay_date,
    date_trunc('week', payment_time)::DATE AS pay_week,
    date_trunc('month', payment_time)::DATE AS pay_month,
    freeweek,
    status,
    pass_type,
    CASE WHEN auto_type IS NOT NULL THEN if(auto_type = 1, 'Yes', 'No') END AS auto_renew,
    title,
    content,
    coalesce(price, 0) AS price,
    coalesce(discount_price, 0) AS discount_price,
    coalesce(money, 0) AS money,
    coalesce(arw_status, 0) AS autorenew_status,
    arw_policy_id AS autorenew_policy,
    date_trunc('week', start_time)::DATE AS start_week,
    date_trunc('month', start_time)::DATE AS start_month,
    date_trunc('year', start_time)::DATE AS start_year,
    market
FROM typed_passes p
LEFT JOIN clean_users u ON u.user_id IS NOT DISTINCT FROM abs(p.user_id)
WHERE is_listed
