SELECT user_id, download_date FROM clean_users ORDER BY download_date DESC NULLS LAST, user_id NULLS LAST
