-- uses: bar_signals
SELECT ticker, trade_date, volatility FROM bar_signals
