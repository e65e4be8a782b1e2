SELECT autorenew_status, status_name, count(*) AS records
FROM clean_passes
LEFT JOIN (VALUES (0, 'Undefined'), (1, 'Current'), (3, 'Payment Failed'), (4, 'Cancelled')) codes(code, status_name)
    ON code = autorenew_status
GROUP BY ALL
