SELECT order_id, coupon_name, coupon_amount FROM clean_trips WHERE coupon_name <> 'NULL'
