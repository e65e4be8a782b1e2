SELECT
    trip_month,
    coalesce(sum(receipts) FILTER (receipts < 0), 0)::DOUBLE AS refunds,
    coalesce(sum(price) FILTER (coupon_name <> 'NULL'), 0)::DOUBLE AS coupon_trip_price
FROM clean_trips
GROUP BY ALL
