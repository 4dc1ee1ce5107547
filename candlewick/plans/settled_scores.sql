-- The scores whose bar has a label.
-- uses: current_scores, bar_signals
SELECT current_scores.*, target, prediction = target AS hit
FROM current_scores JOIN bar_signals USING (ticker, trade_date)
WHERE target IS NOT NULL
