SELECT * REPLACE (revenue::DOUBLE AS revenue, price::DOUBLE AS price, discount_price::DOUBLE AS discount_price)
FROM exact_subscriptions
