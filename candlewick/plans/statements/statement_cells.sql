-- The 460 amount cells of each well-formed file, under the period of their column.
-- uses: statement_statuses
WITH texts AS (
    SELECT path, line_no, period_index, coalesce(trim(cells[period_index + 1], ' '), '') AS cell
    FROM (SELECT *, unnest(range(1, 11))::INT AS period_index FROM statement_file_lines)),
periods AS (
    SELECT path, period_index,
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( 00:00:00)?') AND cell >= '0001'
                THEN try_cast(cell[:10] AS DATE)
            WHEN regexp_full_match(cell, '[A-Z][a-z]{2}-\d\d')
                THEN last_day(try_strptime(replace(cell, '-', '-20'), '%b-%Y')) END AS period_end
    FROM texts
    WHERE line_no = 1)
SELECT path, modified_at, company, line_no, section, item, period_index, period_end, cell,
    CASE WHEN regexp_full_match(replace(cell, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(replace(cell, ',', '') AS DECIMAL(20, 2)) END AS amount
FROM texts
JOIN periods USING (path, period_index)
JOIN expected_lines USING (line_no)
JOIN statement_statuses USING (path)
WHERE status = 'ok'
