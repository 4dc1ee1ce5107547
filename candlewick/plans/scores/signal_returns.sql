-- uses: current_scores, bar_signals
SELECT model_name, date_trunc('month', trade_date)::DATE AS month_start, prediction,
    count(*) AS signals, avg(next_close / close - 1) AS avg_return,
    min(next_close / close - 1) AS worst_return, max(next_close / close - 1) AS best_return
FROM current_scores JOIN bar_signals USING (ticker, trade_date)
WHERE close > 0 AND next_close > 0
GROUP BY model_name, month_start, prediction
