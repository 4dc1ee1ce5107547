-- The last line per ticker and date, with its label, risk and computed averages.
-- uses: load_price_files
SELECT *,
    (high - low) / nullif(open, 0) AS volatility,
    (high - low) / nullif(open, 0) * 100 AS risk_score,
    (lead(close) OVER (PARTITION BY ticker ORDER BY trade_date) > close)::INT AS target,
    CASE WHEN count(close) OVER last_20 = 20 THEN avg(close) OVER last_20 END AS mean_20,
    CASE WHEN count(close) OVER last_50 = 50 THEN avg(close) OVER last_50 END AS mean_50,
    CASE WHEN count(close) OVER last_200 = 200 THEN avg(close) OVER last_200 END AS mean_200
FROM (
    SELECT *
    FROM load_price_files JOIN price_headers USING (path, ticker)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ticker, trade_date))
WINDOW last_20 AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING),
    last_50 AS (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING),
    last_200 AS (PARTITION BY ticker ORDER BY trade_date ROWS 199 PRECEDING)
