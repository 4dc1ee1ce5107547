-- uses: bar_signals
SELECT ticker, trade_date, row_id, close, high, low, open, volume, risk_score
FROM bar_signals
WHERE next_date IS NULL
