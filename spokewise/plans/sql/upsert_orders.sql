SELECT *, min(extract_no) OVER (PARTITION BY order_id) AS first_extract
FROM raw_trips
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY extract_no DESC, user_id DESC, local_time DESC, start_city DESC, startlat DESC, startlng DESC,
        price DESC, payment_method DESC, balance DESC, credit_balance DESC, receipts DESC, coupon_id DESC,
        coupon_type DESC, coupon_name DESC, coupon_amount DESC
) = 1
