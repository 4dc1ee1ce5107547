-- The latest score per model and bar, if it is a probability.
SELECT model_name, ticker, trade_date, probability, (probability > 0.5)::INT AS prediction
FROM (
    SELECT *
    FROM model_scores
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, ticker, trade_date ORDER BY scored_at DESC, score_id DESC) = 1)
WHERE probability BETWEEN 0 AND 1
