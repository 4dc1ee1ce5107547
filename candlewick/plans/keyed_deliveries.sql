-- The deliveries that have a ticker and a date, with non-finite prices made null.
SELECT * REPLACE (
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(open) THEN open END AS open)
FROM daily_bars
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
