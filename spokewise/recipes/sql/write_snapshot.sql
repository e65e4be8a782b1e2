SELECT table_name, NULL::DATE AS trip_month, row_count FROM refresh_snapshot
WHERE table_name <> 'trips' AND row_count > 0
UNION ALL
SELECT 'trips', trip_month, count(*) FROM clean_trips GROUP BY trip_month
