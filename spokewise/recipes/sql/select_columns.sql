SELECT user_id, COLUMNS('^has_') FROM clean_users
