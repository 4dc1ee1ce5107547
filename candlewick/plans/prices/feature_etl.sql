-- uses: file_signals
SELECT ticker, trade_date, close, open, high, low, volume, risk_score,
    (if('50_SMA' IN header, sma_50, 0) > if('200_SMA' IN header, sma_200, 0))::INT AS bullish_ma,
    target, volatility
FROM file_signals
WHERE risk_score IS NOT NULL AND target IS NOT NULL
