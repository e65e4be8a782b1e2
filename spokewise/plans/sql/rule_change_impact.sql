WITH settings (is_proposed, hours, states, added_type) AS (
    VALUES (false, 12, [1, 2, 11], NULL), (true, 15, [1, 2], 'Yearly Pass:Campus Pass')
), accounts AS (
    SELECT is_proposed, userid, market, (createtime - to_hours(hours))::DATE AS joined, state IN states AS is_registered
    FROM settings CROSS JOIN latest_user_records LEFT JOIN clean_market_map ON city = user_city
), rider_weeks AS (
    SELECT user_id, market, min(trip_date) AS first_day, count(*) AS trips FROM clean_trips GROUP BY 1, 2, trip_week
), terms (is_proposed, market, day, measure, value) AS (
    SELECT is_proposed, market, joined, 'downloads', 1::DECIMAL(28, 2) FROM accounts
    UNION ALL
    SELECT is_proposed, market, joined, 'registrations', 1 FROM accounts WHERE is_registered
    UNION ALL
    SELECT is_proposed, u.market, payment_time::DATE, 'pass_revenue', money
    FROM settings CROSS JOIN typed_passes p LEFT JOIN clean_users u ON u.user_id IS NOT DISTINCT FROM abs(p.user_id)
    WHERE is_listed OR pass_type = added_type
    UNION ALL
    SELECT is_proposed, w.market, first_day, 'new_user_trips', trips
    FROM rider_weeks w JOIN accounts ON userid IS NOT DISTINCT FROM user_id
    WHERE first_day - joined <= 7
)
SELECT
    market, date_trunc('week', day)::DATE AS week_start, measure,
    coalesce(sum(value) FILTER (NOT is_proposed), 0)::DOUBLE AS current_value,
    coalesce(sum(value) FILTER (is_proposed), 0)::DOUBLE AS proposed_value
FROM terms
WHERE day IS NOT NULL
GROUP BY 1, 2, 3
HAVING current_value <> proposed_value
