-- uses: labelled_bars
SELECT ticker, trade_date,
    ['open', 'high', 'low', 'volume', 'risk_score', 'bullish_ma', 'volatility'] AS feature_names,
    [open, high, low, volume, risk_score, bullish_ma, volatility]::DOUBLE[] AS features,
    target
FROM labelled_bars
