SELECT record_id, local_time FROM read_trips_csv
