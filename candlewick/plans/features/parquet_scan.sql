-- uses: labelled_bars
SELECT ticker, trade_date, open, high, low, volume, risk_score, bullish_ma, volatility, target
FROM labelled_bars
