SELECT
    market, time_dimension,
    max(users) FILTER (segment = 'active_users') AS active_users,
    sum(users)::BIGINT AS registered_users,
    max(users) FILTER (segment = 'inactive_users') AS inactive_users
FROM active_users_by_market
GROUP BY ALL
