SELECT user_id, download_date, download_date + INTERVAL 7 DAY AS first_week_over FROM clean_users
