-- The tickers that each selection covers.
-- uses: distinct_tickers, default_tickers
SELECT DISTINCT selection_id,
    unnest(CASE WHEN tickers IS NULL THEN (SELECT list(ticker) FROM default_tickers)
        WHEN len(tickers) = 0 THEN (SELECT list(ticker) FROM distinct_tickers)
        ELSE tickers END) AS ticker
FROM selections
