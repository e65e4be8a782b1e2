SELECT coupon_name, sum(unique_users)::BIGINT AS riders FROM coupon_usage GROUP BY coupon_name
