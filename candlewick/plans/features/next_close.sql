-- uses: bar_signals
SELECT ticker, trade_date, close, next_close FROM bar_signals
