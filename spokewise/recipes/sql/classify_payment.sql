SELECT payment_method, trip_payment_type, count(*) AS trips FROM clean_trips GROUP BY ALL
