SELECT
    userid AS user_id,
    user_city,
    first_trip::DATE AS first_trip,
    last_trip::DATE AS last_trip,
    coalesce(total_trips, 0) AS total_trips,
    createtime - INTERVAL 12 HOUR AS download_date,
    download_date::DATE AS join_date,
    date_trunc('week', download_date)::DATE AS start_week,
    date_trunc('month', download_date)::DATE AS start_month,
    date_trunc('year', download_date)::DATE AS start_year,
    if(total_trips > 1, 1, 0) AS has_multiple_trips,
    if(total_trips > 0, 1, 0) AS has_trip,
    is_bind_card AS has_cc,
    if(state IN (1, 2, 11), 1, 0) AS has_registered,
    1 AS has_downloaded,
    market
FROM latest_user_records
LEFT JOIN clean_market_map ON city = user_city
