SELECT
    market,
    start_week AS time_dimension,
    count(*) AS downloads,
    sum(has_registered)::BIGINT AS registrations,
    sum(has_trip)::BIGINT AS first_trip,
    sum(has_multiple_trips)::BIGINT AS multiple_trips,
    count(*) FILTER (u.first_trip = join_date) / nullif(registrations, 0) AS same_day_conversion,
    count(*) FILTER (u.first_trip <= join_date + 3) / nullif(registrations, 0) AS three_day_conversion,
    registrations / downloads AS overall_conversion,
    sum(has_trip) / nullif(registrations, 0) AS ride_conversion
FROM clean_users u
WHERE year(download_date) = 2018
GROUP BY market, start_week
