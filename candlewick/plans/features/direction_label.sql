-- uses: bar_signals
SELECT ticker, trade_date, target FROM bar_signals
