-- uses: statement_cells
WITH quarters AS (
    SELECT *, sum(amount) OVER four AS year_sum, count(amount) OVER four AS filled
    FROM statement_cells
    WHERE line_no = 17
    WINDOW four AS (PARTITION BY path ORDER BY period_index ROWS 3 PRECEDING)),
anchors AS (
    SELECT path, annual.period_end AS year_end, max(quarters.period_index) AS anchor
    FROM quarters JOIN statement_cells AS annual USING (path)
    WHERE annual.line_no = 2 AND annual.period_index = 10 AND filled = 4
        AND abs(year_sum - annual.amount) <= 0.05
    GROUP BY ALL)
SELECT path, period_index, quarters.company,
    last_day(year_end + to_months(3 * (period_index - anchor))) AS quarter_end,
    quarters.amount AS sales, profit.amount AS net_profit
FROM quarters
JOIN (SELECT * FROM statement_cells WHERE line_no = 24) AS profit USING (path, period_index)
LEFT JOIN anchors USING (path)
