SELECT
    market, trip_month, trip_payment_type,
    count(*) AS trips,
    count(*) FILTER (covered) AS covered_trips,
    coalesce(sum(paid) FILTER (covered), 0)::DOUBLE AS covered_collected,
    coalesce(sum(price) FILTER (NOT covered), 0)::DOUBLE AS uncovered_price
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM clean_passes p WHERE p.user_id = t.user_id AND trip_date BETWEEN start_date AND end_date
    ) AS covered
    FROM trip_facts t
)
GROUP BY 1, 2, 3
