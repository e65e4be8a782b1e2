SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM read_trips_csv
