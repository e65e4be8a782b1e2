SELECT
    market, trip_week,
    count(*) FILTER (was_saved) AS trips_before,
    count(*) AS trips_after,
    coalesce(sum(paid) FILTER (was_saved), 0)::DOUBLE AS collected_before,
    sum(paid)::DOUBLE AS collected_after,
    if(trips_before = 0, 'new', 'restated') AS change_kind
FROM (SELECT *, first_extract < (SELECT max(extract_no) FROM raw_trips) AS was_saved FROM trip_facts)
GROUP BY 1, 2
HAVING trips_after <> trips_before
