SELECT city, min(market) AS market, count(DISTINCT market) AS market_count, count(*) AS listed_rows
FROM market_map
WHERE city IS NOT NULL AND market IS NOT NULL
GROUP BY city
