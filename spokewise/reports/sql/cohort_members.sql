SELECT * FROM clean_users WHERE has_registered = 1 AND download_date >= TIMESTAMP '2018-01-01'
