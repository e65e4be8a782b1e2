SELECT trip_month, count(DISTINCT [user_id]) AS riders FROM clean_trips GROUP BY ALL
