-- uses: bar_signals
SELECT ticker, trade_date, close, sma_20, sma_50, sma_200 FROM bar_signals
