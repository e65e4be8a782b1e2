SELECT
    measure, time_frame, value,
    if(measure = 'Revenue', '$' || format('{:,.2f}', value), format('{:,}', value::BIGINT)) AS label
FROM topline
UNION ALL
SELECT 'Last Updated', 'ALL', NULL, strftime(max(trip_time), '%Y-%m-%d %H:%M:%S') FROM clean_trips
