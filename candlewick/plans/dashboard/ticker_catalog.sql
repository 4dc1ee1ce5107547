-- uses: labelled_bars
SELECT ticker, count(*) AS feature_rows, min(trade_date) AS first_date,
    max(trade_date) AS last_date, row_number() OVER (ORDER BY ticker) <= 5 AS is_default
FROM labelled_bars
GROUP BY ticker
