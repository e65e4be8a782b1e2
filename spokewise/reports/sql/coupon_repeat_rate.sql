WITH firsts AS (
    SELECT * FROM trip_facts
    WHERE user_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY user_id)
), followed AS (
    SELECT
        *,
        (
            SELECT sum(paid) FROM trip_facts t
            WHERE t.user_id = f.user_id AND t.trip_date - f.trip_date BETWEEN 1 AND 28
        ) AS paid_later
    FROM firsts f
    WHERE trip_date <= (SELECT max(trip_date) - 28 FROM trip_facts)
)
SELECT
    trip_month,
    nullif(coupon_name, 'NULL') AS coupon_name,
    count(*) AS riders,
    count(paid_later) AS repeat_riders,
    repeat_riders / riders AS repeat_rate,
    coalesce(sum(coupon_amount), 0)::DOUBLE AS coupon_cost,
    coalesce(sum(paid_later), 0)::DOUBLE AS later_revenue
FROM followed
GROUP BY 1, 2
