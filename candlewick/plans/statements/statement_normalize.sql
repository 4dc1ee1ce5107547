-- uses: statement_cells
SELECT path, line_no, item, a[1] AS amount_1, a[2] AS amount_2, a[3] AS amount_3, a[4] AS amount_4,
    a[5] AS amount_5, a[6] AS amount_6, a[7] AS amount_7, a[8] AS amount_8, a[9] AS amount_9,
    a[10] AS amount_10
FROM (
    SELECT path, line_no, item, list(amount ORDER BY period_index) AS a
    FROM statement_cells
    GROUP BY ALL)
