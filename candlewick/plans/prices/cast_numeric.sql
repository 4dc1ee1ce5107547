-- uses: csv_scan
SELECT path, line_no, trade_date, n[1] AS close, n[2] AS high, n[3] AS low, n[4] AS open,
    CASE WHEN n[5] = floor(n[5]) THEN try_cast(volume AS BIGINT) END AS volume,
    n[6] AS sma_20, n[7] AS sma_50, n[8] AS sma_200
FROM (
    SELECT *,
        [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [close, high, low, open, volume, sma_20, sma_50, sma_200]] AS n
    FROM csv_scan)
