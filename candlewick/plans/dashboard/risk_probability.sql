-- uses: prediction_table, chosen_tickers
SELECT model_name, ticker, trade_date, risk_score, probability, prediction
FROM prediction_table JOIN chosen_tickers USING (ticker)
