SELECT trip_month, coalesce(sum(COLUMNS('^(balance|credit_balance|receipts)$')), 0)::DOUBLE AS '\1'
FROM clean_trips
GROUP BY trip_month
