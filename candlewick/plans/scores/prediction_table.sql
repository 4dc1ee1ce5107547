-- uses: current_scores, labelled_bars
SELECT model_name, ticker, trade_date, open, high, low, volume, risk_score, bullish_ma, volatility,
    target, prediction, probability
FROM current_scores JOIN labelled_bars USING (ticker, trade_date)
