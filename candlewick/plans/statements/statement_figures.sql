-- Each well-formed file with all its periods and amounts as one text.
-- uses: statement_cells
SELECT path, company,
    list((period_end, amount) ORDER BY line_no, period_index)::VARCHAR AS figures
FROM statement_cells
GROUP BY path, company
