-- The trips as they stood before the newest extract, with the gaps they had then.
SELECT * REPLACE ((trip_date - lag(trip_date) OVER (PARTITION BY user_id ORDER BY place))::INT AS time_since_last_trip)
FROM trip_facts
WHERE first_extract < (SELECT max(extract_no) FROM raw_trips)
