SELECT
    'conversion_funnel_by_market' AS report,
    'market,time_dimension,downloads,registrations,first_trip,multiple_trips,'
        || 'same_day_conversion,three_day_conversion,overall_conversion,ride_conversion' AS header_line,
    count(*) AS row_count,
    count(DISTINCT nullif(market, 'NA')) AS market_count,
    coalesce(sum(registrations), 0)::DOUBLE AS total
FROM conversion_funnel_by_market
UNION ALL SELECT
    'cohort_retention_by_market',
    'market,time_dimension,period_offset,riders,users,cohort_conversion',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(riders), 0)
FROM cohort_retention_by_market
UNION ALL SELECT
    'trip_distribution_by_market',
    'market,time_dimension,total_trips,riders,total_riders,percent_riders',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(riders), 0)
FROM trip_distribution_by_market
UNION ALL SELECT
    'active_users_by_market',
    'market,time_dimension,segment,users',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(users), 0)
FROM active_users_by_market
UNION ALL SELECT
    'trip_mix_by_market',
    'market,time_dimension,trip_payment_type,trips,users,total_trips,trip_share',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(users), 0)
FROM trip_mix_by_market
UNION ALL SELECT
    'recency_segments_by_market',
    'market,time_dimension,trip_type,trips',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(trips), 0)
FROM recency_segments_by_market
UNION ALL SELECT
    'revenue_breakdown_by_market',
    'market,time_dimension,coupons,pass,free,collected',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(collected::DECIMAL(28, 2)), 0)
FROM revenue_breakdown_by_market
UNION ALL SELECT
    'coupon_usage_by_market',
    'market,time_dimension,coupon_name,trip_type,coupons_used,unique_users,total_coupons',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(coupons_used), 0)
FROM coupon_usage_by_market
UNION ALL SELECT
    'pass_sales_by_market',
    'market,time_dimension,pass_type,passes,converted,users,revenue,full_price,discounted_price',
    count(*), count(DISTINCT nullif(market, 'NA')), coalesce(sum(revenue::DECIMAL(28, 2)), 0)
FROM pass_sales_by_market
