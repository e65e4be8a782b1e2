SELECT start_city, market, count(*) AS trips FROM clean_trips GROUP BY ALL
