SELECT
    market,
    coalesce(trip_payment_type, 'unmatched') AS trip_payment_type,
    date_trunc('month', feedback_time)::DATE AS feedback_month,
    count(*) AS responses,
    count(*) FILTER (grade BETWEEN 1 AND 5) AS graded,
    avg(grade) FILTER (grade BETWEEN 1 AND 5) AS mean_grade,
    count(*) FILTER (grade IN (1, 2)) / nullif(graded, 0) AS low_share
FROM raw_feedback
LEFT JOIN (SELECT * FROM ordered_trips QUALIFY place = min(place) OVER (PARTITION BY order_id)) ON order_id = orderno
GROUP BY 1, 2, 3
