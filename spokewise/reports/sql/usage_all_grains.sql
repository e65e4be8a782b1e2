SELECT
    grain,
    date_trunc(grain, trip_date)::DATE AS time_dimension,
    grouping(market) = 1 AS all_markets,
    market,
    count(*) AS trips,
    count(DISTINCT [user_id]) AS riders,
    coalesce(sum(coupon_amount), 0)::DOUBLE AS coupons,
    coalesce(sum(price) FILTER (trip_payment_type = 'Pass'), 0)::DOUBLE AS pass,
    coalesce(sum(price) FILTER (trip_payment_type = 'Free'), 0)::DOUBLE AS free,
    sum(paid)::DOUBLE AS collected
FROM trip_facts JOIN grains ON true
GROUP BY grain, time_dimension, ROLLUP (market)
