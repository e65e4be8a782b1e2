SELECT user_id, start_week, start_month, start_year FROM clean_users
