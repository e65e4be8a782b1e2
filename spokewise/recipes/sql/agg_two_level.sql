SELECT trip_week, avg(trips) AS mean_trips, max(trips) AS most_trips
FROM (SELECT trip_week, count(*) AS trips FROM clean_trips GROUP BY trip_week, user_id)
GROUP BY ALL
