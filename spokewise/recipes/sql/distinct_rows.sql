SELECT DISTINCT * EXCLUDE (extract_no) FROM raw_trips
