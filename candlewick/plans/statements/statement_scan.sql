-- uses: statement_statuses
SELECT path, company, line_no, cells[1] AS label, cells[2] AS cell_1, cells[3] AS cell_2,
    cells[4] AS cell_3, cells[5] AS cell_4, cells[6] AS cell_5, cells[7] AS cell_6,
    cells[8] AS cell_7, cells[9] AS cell_8, cells[10] AS cell_9, cells[11] AS cell_10
FROM statement_file_lines JOIN statement_statuses USING (path)
WHERE status = 'ok' AND line_no BETWEEN 2 AND 47
