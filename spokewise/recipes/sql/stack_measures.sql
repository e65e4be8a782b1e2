WITH last_trips AS (SELECT * FROM trip_facts QUALIFY trip_week = max(trip_week) OVER () - 7),
last_users AS (SELECT * FROM clean_users QUALIFY start_week = max(start_week) OVER () - 7),
last_passes AS (SELECT * FROM clean_passes QUALIFY pay_week = max(pay_week) OVER () - 7)
SELECT 'Downloads' AS measure, count(*)::DOUBLE AS value FROM last_users
UNION ALL SELECT 'Trips', count(*) FROM last_trips
UNION ALL SELECT 'Revenue', coalesce(sum(paid), 0)
FROM (SELECT paid FROM last_trips UNION ALL SELECT money FROM last_passes)
