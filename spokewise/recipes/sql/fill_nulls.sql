SELECT user_id, price, discount_price, money, autorenew_status FROM clean_passes
