-- uses: bar_signals
SELECT ticker, trade_date, close, risk_score, sma_20, sma_50, sma_200, bullish_ma,
    (max(trade_date) OVER () - trade_date)::INT AS days_behind
FROM bar_signals
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
