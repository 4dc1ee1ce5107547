-- uses: feed_bars
SELECT ticker, lag(trade_date) OVER history AS last_before, trade_date AS first_after,
    (day_no - lag(day_no) OVER history - 1)::INT AS missing_days
FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM feed_bars)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY missing_days > 0
