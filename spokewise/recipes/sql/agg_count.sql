SELECT trip_date, count(*) AS trips FROM clean_trips GROUP BY ALL
