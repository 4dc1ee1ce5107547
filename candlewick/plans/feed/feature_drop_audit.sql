-- uses: bar_signals
SELECT ticker, count(*) AS bars,
    count(*) FILTER (fate = 1) AS last_bar,
    count(*) FILTER (fate = 2) AS no_close,
    count(*) FILTER (fate = 3) AS no_next_close,
    count(*) FILTER (fate = 4) AS no_risk,
    count(*) FILTER (fate = 5) AS kept
FROM (
    SELECT ticker,
        CASE WHEN next_date IS NULL THEN 1 WHEN close IS NULL THEN 2 WHEN next_close IS NULL THEN 3
            WHEN risk_score IS NULL THEN 4 ELSE 5 END AS fate
    FROM bar_signals)
GROUP BY ticker
