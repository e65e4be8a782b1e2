SELECT 'topline_tiles' AS dataset, count(*) AS row_count, sum(value::DECIMAL(28, 2))::DOUBLE AS total
FROM topline_tiles
UNION ALL SELECT 'conversion_funnel', count(*), coalesce(sum(registrations), 0) FROM conversion_funnel
UNION ALL SELECT 'cohort_retention', count(*), coalesce(sum(riders), 0) FROM cohort_retention
UNION ALL SELECT 'trip_distribution', count(*), coalesce(sum(riders), 0) FROM trip_distribution
UNION ALL SELECT 'active_users', count(*), coalesce(sum(users), 0) FROM active_users
UNION ALL SELECT 'trip_mix', count(*), coalesce(sum(users), 0) FROM trip_mix
UNION ALL SELECT 'recency_segments', count(*), coalesce(sum(trips), 0) FROM recency_segments
UNION ALL SELECT 'revenue_breakdown', count(*), coalesce(sum(revenue::DECIMAL(28, 2)), 0) FROM revenue_breakdown
UNION ALL SELECT 'coupon_usage', count(*), coalesce(sum(coupons_used), 0) FROM coupon_usage
UNION ALL SELECT 'coupon_riders', count(*), coalesce(sum(riders), 0) FROM coupon_riders
UNION ALL SELECT 'pass_sales', count(*), coalesce(sum(revenue::DECIMAL(28, 2)), 0) FROM pass_sales
UNION ALL SELECT 'trial_conversion', count(*), coalesce(sum(converted), 0) FROM trial_conversion
UNION ALL SELECT 'recent_trip_points', count(*), NULL FROM recent_trip_points
UNION ALL SELECT 'selector_values', count(*), NULL FROM selector_values
