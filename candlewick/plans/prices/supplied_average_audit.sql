-- uses: file_signals
WITH compared AS (
    SELECT ticker, trade_date, header, unnest([20, 50, 200]) AS window_bars,
        unnest([sma_20, sma_50, sma_200]) AS supplied, unnest([mean_20, mean_50, mean_200]) AS mean
    FROM file_signals),
checked AS (
    SELECT *, (supplied IS NULL) <> (mean IS NULL) OR abs(supplied - mean) > 0.001 AS differs
    FROM compared
    WHERE list_contains(header, window_bars || '_SMA'))
SELECT ticker, window_bars, count(*) AS bars, count(*) FILTER (differs) AS mismatches,
    min(trade_date) FILTER (differs) AS first_mismatch
FROM checked
GROUP BY ticker, window_bars
