SELECT * FROM clean_users WHERE COLUMNS(*) IS NOT NULL
