-- uses: distinct_tickers
SELECT ticker FROM distinct_tickers ORDER BY ticker LIMIT 5
