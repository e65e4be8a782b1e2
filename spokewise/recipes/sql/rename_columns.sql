SELECT id AS rating_id, userid AS user_id, orderno AS order_id, grade FROM raw_feedback
