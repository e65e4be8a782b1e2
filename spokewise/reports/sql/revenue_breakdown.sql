SELECT time_dimension, payment_type, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (
    SELECT
        trip_week AS time_dimension,
        unnest(['coupons', 'pass', 'free', 'collected']) AS payment_type,
        unnest([
            coupon_amount, if(trip_payment_type = 'Pass', price, 0), if(trip_payment_type = 'Free', price, 0), paid
        ]) AS amount
    FROM trip_facts
    WHERE market IS NOT NULL
)
GROUP BY 1, 2
