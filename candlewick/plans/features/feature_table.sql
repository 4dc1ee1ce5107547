-- uses: labelled_bars
SELECT ticker, trade_date, close, open, high, low, volume, risk_score, bullish_ma, target,
    volatility, sma_20, sma_50, sma_200
FROM labelled_bars
