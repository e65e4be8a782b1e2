SELECT user_id, if(download_date = start_week, start_week, start_week + 7)::TIMESTAMP AS first_whole_week
FROM clean_users
