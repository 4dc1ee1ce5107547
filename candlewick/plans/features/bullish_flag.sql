-- uses: bar_signals
SELECT ticker, trade_date, sma_50, sma_200, bullish_ma FROM bar_signals
