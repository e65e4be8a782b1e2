SELECT user_id, download_date FROM clean_users WHERE year(download_date) = 2018
