SELECT
    market, join_date,
    count(*) AS downloads,
    sum(has_registered)::BIGINT AS registrations,
    sum(has_trip)::BIGINT AS first_trip,
    sum(has_multiple_trips)::BIGINT AS multiple_trips
FROM clean_users
WHERE year(join_date) = 2018
GROUP BY 1, 2
