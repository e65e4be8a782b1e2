SELECT (first_trip - join_date)::INT AS days_to_first_trip, count(*) AS users FROM clean_users GROUP BY ALL
