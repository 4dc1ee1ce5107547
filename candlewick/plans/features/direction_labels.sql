-- uses: feed_bars
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS bar_no FROM feed_bars)
SELECT bar.ticker, bar.trade_date, horizon, bar.close, later.trade_date AS next_date,
    later.close AS next_close, (later.close > bar.close)::INT AS target
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM numbered) AS bar
LEFT JOIN numbered AS later ON later.ticker = bar.ticker AND later.bar_no = bar.bar_no + horizon
