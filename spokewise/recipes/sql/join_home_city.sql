SELECT user_city, count(*) FILTER (is_pass) AS pass_records, count(*) FILTER (NOT is_pass) AS ratings
FROM (SELECT user_city, true AS is_pass FROM clean_passes UNION ALL SELECT user_city, false FROM clean_feedback)
GROUP BY ALL
