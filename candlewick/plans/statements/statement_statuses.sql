-- Every file of the statement folder with its company and status.
-- uses: statement_file_lines, expected_lines
SELECT * EXCLUDE (cells), regexp_replace(path[:-5], ' \(\d+\)$', '') AS company,
    CASE WHEN contains(path, '/') OR NOT ends_with(path, '.csv') THEN 'skipped'
        WHEN trim(cells[1], ' ') <> 'Report Date' THEN 'bad_header'
        WHEN first_bad_line IS NOT NULL THEN 'bad_layout'
        ELSE 'ok' END AS status
FROM (
    SELECT path, modified_at, (
        SELECT min(line_no) FROM expected_lines AS expected WHERE NOT EXISTS (
            FROM statement_file_lines AS found
            WHERE found.path = file.path AND found.line_no = expected.line_no
                AND trim(found.cells[1], ' ') = item)) AS first_bad_line
    FROM statement_files AS file)
JOIN (SELECT path, cells FROM statement_file_lines WHERE line_no = 1) USING (path)
