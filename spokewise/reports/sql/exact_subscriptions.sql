-- Subscriptions with their amounts still as decimals.
SELECT
    user_id, user_city, market, pass_type, auto_renew,
    count(DISTINCT [create_time]) AS passes,
    CASE max(autorenew_status)
        WHEN 0 THEN 'Undefined' WHEN 1 THEN 'Current' WHEN 3 THEN 'Payment Failed' WHEN 4 THEN 'Cancelled'
    END AS current_status,
    min(start_date) AS day_start,
    date_trunc('week', day_start)::DATE AS week_start,
    date_trunc('month', day_start)::DATE AS month_start,
    date_trunc('year', day_start)::DATE AS year_start,
    sum(money) AS revenue,
    max(price) AS price,
    max(discount_price) AS discount_price,
    CASE WHEN count(freeweek) > 0 THEN if(min(freeweek) = 1, 'Yes', 'No') END AS free_week,
    count(*) FILTER (freeweek = 2) AS paid_passes,
    passes AS pay_periods
FROM clean_passes
GROUP BY 1, 2, 3, 4, 5
