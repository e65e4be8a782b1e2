SELECT value FROM topline WHERE measure = 'Revenue' AND time_frame = 'WTD'
