SELECT order_id, paid::DOUBLE AS collected, (coalesce(price, 0) - paid - coalesce(coupon_amount, 0))::DOUBLE AS waived
FROM trip_facts
