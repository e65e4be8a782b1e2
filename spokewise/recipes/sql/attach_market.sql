SELECT user_id, user_city, coalesce(market, 'Unknown') AS market FROM clean_users
