-- uses: statement_cells
SELECT path, line_no, period_index, company, section, item,
    CASE WHEN section <> 'quarterly_income' THEN period_end END AS period_end, amount
FROM statement_cells
