-- uses: labelled_bars
SELECT 'features' AS table_name, count(*) AS total_rows, count(DISTINCT ticker) AS tickers
FROM labelled_bars
UNION ALL
SELECT 'predictions', 0, 0
