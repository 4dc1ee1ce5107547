-- uses: csv_scan
SELECT * REPLACE (try_cast(trade_date AS DATE) AS trade_date)
FROM csv_scan
WHERE regexp_full_match(csv_scan.trade_date, '\d{4}-\d\d-\d\d')
    AND year(try_cast(csv_scan.trade_date AS DATE)) > 0
