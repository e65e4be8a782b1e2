SELECT abs(user_id) AS buyer_id, count(*) AS records, count(*) FILTER (user_id < 0) AS negated_records
FROM raw_passes
GROUP BY ALL
