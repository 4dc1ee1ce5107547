-- uses: past_features, labelled_bars
SELECT ticker, trade_date,
    CASE WHEN o.target IS NULL THEN 'insert' WHEN n.target IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    n.close, n.risk_score, n.bullish_ma, n.target
FROM (SELECT * FROM past_features WHERE moment = TIMESTAMP '2025-12-01') AS o
FULL JOIN labelled_bars AS n USING (ticker, trade_date)
WHERE (o.close, o.open, o.high, o.low, o.volume, o.target, o.bullish_ma)
    IS DISTINCT FROM (n.close, n.open, n.high, n.low, n.volume, n.target, n.bullish_ma)
