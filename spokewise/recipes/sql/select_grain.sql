SELECT grain, date_trunc(grain, join_date)::DATE AS time_dimension, count(*) AS downloads
FROM clean_users JOIN grains ON true
GROUP BY ALL
