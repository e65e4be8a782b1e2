SELECT * EXCLUDE (place, first_extract) FROM ordered_trips
