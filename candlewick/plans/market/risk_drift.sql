-- uses: labelled_bars
WITH binned AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start,
        least(greatest(floor(risk_score), 0), 9) AS bin
    FROM labelled_bars),
baseline AS (SELECT * FROM binned WHERE month_start < DATE '2025-01-01'),
grid AS (
    SELECT month_start, count(*) AS feature_rows, unnest(range(10)) AS bin
    FROM binned
    WHERE month_start >= DATE '2025-01-01'
    GROUP BY month_start),
shares AS (
    SELECT month_start, feature_rows,
        (SELECT count(*) + 1 FROM binned WHERE month_start = grid.month_start AND bin = grid.bin)
            / (feature_rows + 10) AS m,
        (SELECT count(*) + 1 FROM baseline WHERE bin = grid.bin)
            / (SELECT count(*) + 10 FROM baseline) AS b
    FROM grid)
SELECT month_start, feature_rows, sum((m - b) * ln(m / b)) AS psi FROM shares GROUP BY ALL
