SELECT user_id, start_date, end_date, pay_date FROM clean_passes
