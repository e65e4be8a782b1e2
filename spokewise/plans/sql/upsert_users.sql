WITH first_delivery AS (
    SELECT DISTINCT userid, true AS was_saved FROM raw_users WHERE lasttime IS NULL OR lasttime < '2018-07-01'
)
SELECT
    u.*,
    CASE WHEN was_saved IS NULL THEN 'inserted' WHEN lasttime >= '2018-07-01' THEN 'updated' ELSE 'unchanged' END
        AS merge_action
FROM clean_users u
JOIN latest_user_records r ON r.userid IS NOT DISTINCT FROM user_id
LEFT JOIN first_delivery f ON f.userid IS NOT DISTINCT FROM user_id
