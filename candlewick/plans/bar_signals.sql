-- Every bar with its averages, trend flag, risk and label.
-- uses: feed_bars
SELECT *, (sma_50 > sma_200)::INT AS bullish_ma, (next_close > close)::INT AS target
FROM (
    SELECT *,
        (high - low) / nullif(open, 0) AS volatility,
        (high - low) / nullif(open, 0) * 100 AS risk_score,
        lead(close) OVER history AS next_close,
        lead(trade_date) OVER history AS next_date,
        CASE WHEN count(close) OVER last_20 = 20 THEN avg(close) OVER last_20 END AS sma_20,
        CASE WHEN count(close) OVER last_50 = 50 THEN avg(close) OVER last_50 END AS sma_50,
        CASE WHEN count(close) OVER last_200 = 200 THEN avg(close) OVER last_200 END AS sma_200
    FROM feed_bars
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date),
        last_20 AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING),
        last_50 AS (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING),
        last_200 AS (PARTITION BY ticker ORDER BY trade_date ROWS 199 PRECEDING))
