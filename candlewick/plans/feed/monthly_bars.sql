-- uses: feed_bars
SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bars,
    first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
    sum(volume)::DECIMAL(38, 0) AS volume
FROM feed_bars
GROUP BY ticker, month_start
