-- The feature rows as they stood at two past moments.
-- uses: keyed_deliveries
WITH known AS (
    SELECT *
    FROM (VALUES (TIMESTAMP '2025-07-01'), (TIMESTAMP '2025-12-01')) AS moments (moment)
    JOIN keyed_deliveries ON received_at < moment
    QUALIFY row_number() OVER (
        PARTITION BY moment, ticker, trade_date ORDER BY received_at DESC, row_id DESC) = 1)
SELECT moment, ticker, trade_date, close, open, high, low, volume,
    (high - low) / nullif(open, 0) * 100 AS risk_score,
    CASE WHEN count(close) OVER last_200 = 200
        THEN (avg(close) OVER last_50 > avg(close) OVER last_200)::INT END AS bullish_ma,
    (lead(close) OVER history > close)::INT AS target,
    (high - low) / nullif(open, 0) AS volatility
FROM known
WINDOW history AS (PARTITION BY moment, ticker ORDER BY trade_date),
    last_50 AS (PARTITION BY moment, ticker ORDER BY trade_date ROWS 49 PRECEDING),
    last_200 AS (PARTITION BY moment, ticker ORDER BY trade_date ROWS 199 PRECEDING)
QUALIFY risk_score IS NOT NULL AND target IS NOT NULL
