-- The declared columns of each kind of file.
SELECT kind, column_type, unnest(string_split(names, ' ')) AS column_name
FROM (
    SELECT unnest(if(source = 'trips', ['trips_quarterly', 'trips_recent'], [source])) AS kind, column_type, names
    FROM (VALUES
        ('users', 'bigint', 'userid'),
        ('users', 'int', 'state is_bind_card total_trips'),
        ('users', 'time', 'createtime first_trip last_trip bindtime lasttime last_usedtime'),
        ('users', 'text', 'user_city'),
        ('trips', 'bigint', 'order_id user_id coupon_id'),
        ('trips', 'int', 'payment_method coupon_type'),
        ('trips', 'time', 'local_time'),
        ('trips', 'double', 'startlat startlng'),
        ('trips', 'money', 'price balance credit_balance receipts coupon_amount'),
        ('trips', 'text', 'start_city coupon_name'),
        ('passes', 'bigint', 'user_id arw_pass_id arw_policy_id'),
        ('passes', 'int', 'auto_type freeweek status arw_run_count arw_status'),
        ('passes', 'time', 'create_time start_time end_time update_time payment_time'),
        ('passes', 'money', 'price discount_price money'),
        ('passes', 'text', 'title content'),
        ('feedback', 'bigint', 'id userid orderno'),
        ('feedback', 'int', 'grade'),
        ('feedback', 'time', 'feedback_time'),
        ('feedback', 'text', 'feedback_options feedback_comment')
    ) declared(source, column_type, names)
)
