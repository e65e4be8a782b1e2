SELECT trip_iso_week, start_day, start_hour, count(*) AS trips FROM clean_trips GROUP BY ALL
