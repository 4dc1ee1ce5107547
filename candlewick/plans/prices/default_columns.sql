-- uses: file_signals
SELECT ticker, trade_date, close, high, low, open, volume,
    if('20_SMA' IN header, sma_20, 0) AS sma_20,
    if('50_SMA' IN header, sma_50, 0) AS sma_50,
    if('200_SMA' IN header, sma_200, 0) AS sma_200
FROM file_signals
