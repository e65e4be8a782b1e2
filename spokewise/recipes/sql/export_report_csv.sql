-- CSV cannot tell a market that is called NA from a missing one.
SELECT * REPLACE (nullif(market, 'NA') AS market) FROM trip_mix_by_market
