SELECT * FROM latest_user_records
