WITH checked AS (
    SELECT ticker,
        ticker IS NULL OR trade_date IS NULL AS missing_key,
        NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false)
            AS missing_price,
        len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p <= 0]) > 0
            AS nonpositive_price,
        isfinite(high) AND isfinite(low) AND high < low AS high_below_low,
        NOT missing_price AND low <= high
            AND (least(open, close) < low OR greatest(open, close) > high) AS outside_range,
        volume IS NULL OR volume < 0 AS bad_volume,
        received_at::DATE > trade_date AS late,
        row_number() OVER (PARTITION BY row_id) > 1 AS repeated,
        NOT missing_key AND rank() OVER (
            PARTITION BY ticker, trade_date ORDER BY received_at DESC, row_id DESC) > 1
            AS superseded
    FROM daily_bars),
findings AS (FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (ticker))))),
rules AS (
    SELECT unnest(['missing_key', 'missing_price', 'nonpositive_price', 'high_below_low',
        'outside_range', 'bad_volume', 'late', 'repeated', 'superseded']) AS rule)
SELECT rule, count(broken) AS bad_rows,
    count(broken) / (SELECT nullif(count(*), 0) FROM daily_bars) AS bad_share,
    count(DISTINCT ticker) AS tickers
FROM rules LEFT JOIN (SELECT * FROM findings WHERE broken) USING (rule)
GROUP BY rule
