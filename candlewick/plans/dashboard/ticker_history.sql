-- uses: labelled_bars
SELECT ticker, trade_date, close, sma_50, sma_200,
    (row_number() OVER (PARTITION BY ticker ORDER BY trade_date))::INT AS point_no
FROM labelled_bars
WHERE ticker IN (
    SELECT coalesce(chart_ticker, tickers[1], (SELECT min(ticker) FROM labelled_bars))
    FROM selections)
