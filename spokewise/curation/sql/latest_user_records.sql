SELECT *
FROM raw_users
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY createtime DESC NULLS LAST, state DESC NULLS LAST, is_bind_card DESC NULLS LAST,
        user_city DESC NULLS LAST, total_trips DESC NULLS LAST, first_trip DESC NULLS LAST,
        last_trip DESC NULLS LAST, bindtime DESC NULLS LAST, lasttime DESC NULLS LAST,
        last_usedtime DESC NULLS LAST
) = 1
