WITH corrected AS (
    SELECT city, if(market = 'Miami Campuses', 'Miami', market) AS new_market
    FROM (SELECT city, market FROM clean_market_map UNION ALL SELECT city, suggested_market FROM unmapped_cities)
), saved AS (
    SELECT 'users' AS table_name, market AS old_market, user_city AS city, user_id FROM clean_users
    UNION ALL SELECT 'trips', market, start_city, user_id FROM clean_trips
    UNION ALL SELECT 'passes', market, user_city, user_id FROM clean_passes
    UNION ALL SELECT 'feedback', market, user_city, user_id FROM clean_feedback
)
SELECT table_name, old_market, new_market, count(*) AS row_count, count(DISTINCT [user_id]) AS user_count
FROM saved LEFT JOIN corrected USING (city)
GROUP BY 1, 2, 3
