-- uses: bar_signals
WITH first_labels AS (
    SELECT ticker, trade_date,
        (lead(close) OVER (PARTITION BY ticker ORDER BY trade_date) > close)::INT AS first_target
    FROM (
        SELECT DISTINCT ON (ticker, trade_date) * FROM keyed_deliveries ORDER BY received_at, row_id
    ))
SELECT date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bars,
    count(*) FILTER (first_target <> target) AS flipped,
    count(target) FILTER (first_target IS NULL) AS gained,
    count(first_target) FILTER (target IS NULL) AS lost
FROM bar_signals JOIN first_labels USING (ticker, trade_date)
GROUP BY month_start
