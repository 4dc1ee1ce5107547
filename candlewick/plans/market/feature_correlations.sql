-- uses: labelled_bars
WITH named AS (
    SELECT unnest(range(8)) AS column_no, unnest(['open', 'high', 'low', 'volume', 'risk_score',
        'bullish_ma', 'volatility', 'target']) AS name),
cells AS (
    SELECT ticker, trade_date, unnest(range(8)) AS column_no,
        unnest([open, high, low, volume, risk_score, bullish_ma, volatility, target]) AS figure
    FROM labelled_bars),
measured AS (
    SELECT a.column_no AS a_no, b.column_no AS b_no, count(*) AS pairs,
        CASE WHEN count(DISTINCT a.figure) > 1 AND count(DISTINCT b.figure) > 1
            THEN corr(a.figure, b.figure) END AS correlation
    FROM cells AS a JOIN cells AS b USING (ticker, trade_date)
    WHERE a.column_no < b.column_no AND a.figure IS NOT NULL AND b.figure IS NOT NULL
    GROUP BY a_no, b_no)
SELECT a.name AS column_a, b.name AS column_b, coalesce(pairs, 0) AS pairs, correlation
FROM named AS a
JOIN named AS b ON a.column_no < b.column_no
LEFT JOIN measured ON a_no = a.column_no AND b_no = b.column_no
