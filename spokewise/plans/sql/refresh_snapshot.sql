SELECT
    'users' AS table_name, count(*) AS row_count, count(DISTINCT [user_id]) AS user_count,
    count(*) - count(market) AS no_market, coalesce(sum(total_trips), 0)::DOUBLE AS total
FROM clean_users
UNION ALL
SELECT 'trips', count(*), count(DISTINCT [user_id]), count(*) - count(market), coalesce(sum(price), 0)
FROM clean_trips
UNION ALL
SELECT 'passes', count(*), count(DISTINCT [user_id]), count(*) - count(market), coalesce(sum(money), 0)
FROM clean_passes
UNION ALL
SELECT 'feedback', count(*), count(DISTINCT [user_id]), count(*) - count(market), coalesce(sum(grade), 0)
FROM clean_feedback
UNION ALL
SELECT 'topline', count(*), NULL, NULL, sum(value::DECIMAL(28, 2)) FROM topline
