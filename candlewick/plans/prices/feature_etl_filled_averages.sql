-- uses: file_signals
SELECT ticker, trade_date, close, open, high, low, volume, risk_score,
    (sma_50 > sma_200)::INT AS bullish_ma, target, volatility, sma_20, sma_50, sma_200
FROM (
    SELECT * REPLACE (
        if('20_SMA' IN header, sma_20, mean_20) AS sma_20,
        if('50_SMA' IN header, sma_50, mean_50) AS sma_50,
        if('200_SMA' IN header, sma_200, mean_200) AS sma_200)
    FROM file_signals)
WHERE risk_score IS NOT NULL AND target IS NOT NULL
