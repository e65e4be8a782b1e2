SELECT
    t.order_id, t.user_id, t.trip_time, t.market, t.trip_payment_type, t.receipts, t.time_since_join,
    t.time_since_last_trip,
    CASE
        WHEN e.place IS NULL THEN 'inserted'
        WHEN e.time_since_last_trip IS DISTINCT FROM t.time_since_last_trip THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM ordered_trips t
LEFT JOIN earlier_trips e ON e.place = t.place
