-- uses: filter_tickers
SELECT * FROM filter_tickers ORDER BY ticker, trade_date LIMIT 100
