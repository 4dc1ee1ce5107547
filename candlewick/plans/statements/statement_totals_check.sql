-- uses: statement_cells
WITH rules (rule, total_line, first_line, last_line) AS (
    VALUES ('liabilities', 30, 26, 29), ('assets', 35, 31, 34), ('balance', 35, 30, 30),
        ('cash_flow', 45, 42, 44))
SELECT path, period_index, rule, max(amount) FILTER (line_no = total_line) AS stated,
    (sum(amount) FILTER (line_no <> total_line))::DECIMAL(22, 2) AS computed,
    (stated - computed)::DECIMAL(22, 2) AS difference
FROM statement_cells JOIN rules ON line_no = total_line OR line_no BETWEEN first_line AND last_line
GROUP BY path, period_index, rule
HAVING abs(difference) > 0.05
