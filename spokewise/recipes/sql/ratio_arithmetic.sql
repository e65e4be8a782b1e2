SELECT
    market,
    count(*) AS trips,
    sum(paid)::DOUBLE AS collected,
    collected / nullif(sum(price), 0)::DOUBLE AS collected_share,
    collected / trips AS collected_per_trip
FROM trip_facts
GROUP BY market
