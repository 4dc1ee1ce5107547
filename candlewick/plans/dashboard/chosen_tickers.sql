-- The tickers that any selection lists, or all if none is listed.
-- uses: distinct_tickers
WITH listed AS (SELECT unnest(tickers) AS ticker FROM selections)
SELECT ticker
FROM distinct_tickers
WHERE ticker IN (SELECT ticker FROM listed) OR (SELECT count(ticker) FROM listed) = 0
