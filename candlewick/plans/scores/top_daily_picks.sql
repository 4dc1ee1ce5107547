-- uses: current_scores, bar_signals
SELECT model_name, trade_date,
    (row_number() OVER (PARTITION BY model_name, trade_date ORDER BY probability DESC, ticker))::INT
        AS pick_no,
    ticker, probability, risk_score
FROM current_scores LEFT JOIN bar_signals USING (ticker, trade_date)
WHERE probability > 0.5
QUALIFY pick_no <= 5
