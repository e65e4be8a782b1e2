-- The ordered trips with the money collected for each and its rider's lifecycle segment.
SELECT
    *,
    coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0) AS paid,
    CASE
        WHEN time_since_join <= 7 THEN 'New User'
        WHEN time_since_last_trip IS NOT NULL THEN if(time_since_last_trip > 28, 'Lapsed User', 'Returning User')
        ELSE if(time_since_join IS NULL, 'Other', 'First Time User')
    END AS trip_type
FROM ordered_trips
