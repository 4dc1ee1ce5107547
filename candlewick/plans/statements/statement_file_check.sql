-- uses: statement_cells
SELECT path, status, CASE WHEN status = 'bad_layout' THEN first_bad_line END AS first_bad_line,
    periods, amounts, bad_cells
FROM statement_statuses
LEFT JOIN (
    SELECT path, (count(period_end) FILTER (line_no = 2))::INT AS periods,
        count(amount)::INT AS amounts,
        (count(*) FILTER (cell <> '' AND amount IS NULL))::INT AS bad_cells
    FROM statement_cells
    GROUP BY path) USING (path)
