SELECT
    id, userid AS user_id, orderno, grade, feedback_options, feedback_comment,
    feedback_time::DATE AS feedback_date, feedback_time, user_city, market
FROM raw_feedback
LEFT JOIN clean_users u ON u.user_id IS NOT DISTINCT FROM userid
