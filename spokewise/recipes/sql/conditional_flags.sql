SELECT user_id, has_trip, CASE WHEN has_cc = 1 THEN 'Yes' WHEN has_cc <> 1 THEN 'No' END AS card_on_file
FROM clean_users
