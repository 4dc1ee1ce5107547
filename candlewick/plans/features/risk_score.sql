-- uses: bar_signals
SELECT ticker, trade_date, risk_score FROM bar_signals
