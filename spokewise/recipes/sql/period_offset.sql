SELECT
    user_id,
    ((date_trunc('week', last_trip)::DATE - start_week) // 7)::INT AS weeks,
    date_diff('month', start_month, last_trip)::INT AS months
FROM clean_users
