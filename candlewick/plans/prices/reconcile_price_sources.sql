-- uses: file_signals, feed_bars
WITH compared AS (
    SELECT ticker, trade_date,
        CASE WHEN d.row_id IS NULL THEN 'file_only'
            WHEN f.path IS NULL THEN 'feed_only'
            WHEN f.volume IS NOT DISTINCT FROM d.volume
                AND (abs(f.close - d.close) <= 0.001 OR coalesce(f.close, d.close) IS NULL)
                AND (abs(f.high - d.high) <= 0.001 OR coalesce(f.high, d.high) IS NULL)
                AND (abs(f.low - d.low) <= 0.001 OR coalesce(f.low, d.low) IS NULL)
                AND (abs(f.open - d.open) <= 0.001 OR coalesce(f.open, d.open) IS NULL)
                THEN 'matching'
            ELSE 'differing' END AS finding
    FROM file_signals AS f FULL JOIN feed_bars AS d USING (ticker, trade_date))
SELECT ticker,
    count(*) FILTER (finding = 'file_only') AS file_only,
    count(*) FILTER (finding = 'feed_only') AS feed_only,
    count(*) FILTER (finding = 'matching') AS matching,
    count(*) FILTER (finding = 'differing') AS differing,
    min(trade_date) FILTER (finding = 'differing') AS first_difference
FROM compared
GROUP BY ticker
