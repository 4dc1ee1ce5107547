-- uses: bar_signals
WITH fates AS (
    SELECT model_name,
        CASE WHEN ticker IS NULL OR trade_date IS NULL THEN 'keyless'
            WHEN row_number() OVER newest_first > 1 THEN 'replaced'
            WHEN (probability BETWEEN 0 AND 1) IS NOT TRUE THEN 'invalid'
            WHEN row_id IS NULL THEN 'no_bar'
            WHEN target IS NULL THEN 'unsettled' END AS fate
    FROM model_scores LEFT JOIN bar_signals USING (ticker, trade_date)
    WINDOW newest_first AS (
        PARTITION BY model_name, ticker, trade_date ORDER BY scored_at DESC, score_id DESC))
SELECT model_name, count(*) AS deliveries,
    count(*) FILTER (fate = 'keyless') AS keyless,
    count(*) FILTER (fate = 'replaced') AS replaced,
    count(*) FILTER (fate = 'invalid') AS invalid,
    count(*) FILTER (fate = 'no_bar') AS no_bar,
    count(*) FILTER (fate = 'unsettled') AS unsettled,
    count(*) FILTER (fate IS NULL) AS outcomes
FROM fates
GROUP BY model_name
