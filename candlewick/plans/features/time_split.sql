-- uses: labelled_bars
SELECT ticker, trade_date, next_date AS label_date, target,
    CASE WHEN trade_date >= DATE '2025-01-01' THEN 'test'
        WHEN next_date < DATE '2025-01-01' THEN 'train'
        ELSE 'purged' END AS split
FROM labelled_bars
