-- uses: load_price_files
WITH checked AS (
    SELECT path, line_no,
        CASE WHEN b.trade_date IS NULL THEN 'bad_date'
            WHEN line_no < max(line_no) OVER (PARTITION BY path, b.trade_date) THEN 'superseded'
            WHEN len([cell FOR cell IN [t.close, t.high, t.low, t.open, t.volume, t.sma_20,
                    t.sma_50, t.sma_200] IF cell <> ''])
                > list_count([b.close, b.high, b.low, b.open, b.volume, b.sma_20, b.sma_50,
                    b.sma_200]) THEN 'bad_number'
            WHEN '' IN (t.close, t.high, t.low, t.open) THEN 'missing_price'
            WHEN b.open = 0 THEN 'zero_open' END AS reason,
        line
    FROM csv_scan AS t
    JOIN price_file_lines USING (path, line_no)
    LEFT JOIN load_price_files AS b USING (path, line_no)
    WHERE t.trade_date NOT IN ('Price', 'Ticker', 'Date') AND list_max(cells) <> '')
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT path, 0, if(ticker = '', 'bad_name', 'bad_header'), NULL
FROM ticker_from_path ANTI JOIN price_headers USING (path)
WHERE NOT contains(path, '/') AND ends_with(path, '.csv')
