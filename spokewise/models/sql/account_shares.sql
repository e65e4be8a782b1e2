-- Every account's trips in each market, among which the heavy ones are sought.
SELECT market, user_id, count(*) AS trips, sum(count(*)) OVER (PARTITION BY market)::BIGINT AS market_trips
FROM clean_trips
WHERE user_id IS NOT NULL
GROUP BY 1, 2
