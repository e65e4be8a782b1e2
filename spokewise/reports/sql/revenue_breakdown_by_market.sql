SELECT market, time_dimension, coupons, pass, free, collected
FROM usage_all_grains
WHERE grain = 'week' AND NOT all_markets
