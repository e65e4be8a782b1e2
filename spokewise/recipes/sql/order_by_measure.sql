SELECT coupon_name, count(*) AS uses, row_number() OVER (ORDER BY count(*), coupon_name)::INT AS coupon_order
FROM clean_trips
WHERE coupon_name <> 'NULL'
GROUP BY coupon_name
