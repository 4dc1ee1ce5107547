-- uses: statement_cells
SELECT DISTINCT path, line_no, section, item FROM statement_cells
