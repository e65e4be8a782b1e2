SELECT
    city,
    count(*) FILTER (is_user) AS users,
    count(*) FILTER (NOT is_user) AS trips,
    (SELECT min(market) FROM clean_market_map m WHERE lower(trim(m.city, ' ')) = lower(trim(c.city, ' ')))
        AS suggested_market
FROM (
    SELECT user_city AS city, true AS is_user FROM clean_users WHERE market IS NULL
    UNION ALL SELECT start_city, false FROM clean_trips WHERE market IS NULL
) c
WHERE city IS NOT NULL
GROUP BY city
