-- uses: statement_cells
SELECT company, line_no, period_end, section, item, amount, path,
    (count(*) OVER figure)::INT AS versions, count(DISTINCT amount) OVER figure > 1 AS restated
FROM statement_cells
WHERE section <> 'quarterly_income' AND period_end IS NOT NULL
WINDOW figure AS (PARTITION BY company, line_no, period_end)
QUALIFY row_number() OVER (figure ORDER BY modified_at DESC, path DESC, period_index DESC) = 1
