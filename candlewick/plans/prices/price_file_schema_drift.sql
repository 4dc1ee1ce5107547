-- uses: strip_preamble
WITH headings AS (
    SELECT path, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
    FROM price_headers),
kinds AS (
    SELECT path, column_name, column_no, coalesce(cells[column_no], '') AS cell,
        CASE WHEN cells IS NULL THEN NULL
            WHEN cell = '' THEN 'empty'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND year(try_cast(cell AS DATE)) > 0
                THEN 'date'
            WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN 'number'
            ELSE 'string' END AS kind
    FROM headings
    LEFT JOIN (FROM price_file_lines SEMI JOIN strip_preamble USING (path, line_no)) USING (path)
    WHERE column_name <> '')
SELECT column_name, column_no, count(DISTINCT path) AS files,
    count(*) FILTER (kind = 'empty') AS empty_cells,
    count(*) FILTER (kind = 'date') AS date_cells,
    count(*) FILTER (kind = 'number') AS number_cells,
    count(*) FILTER (kind = 'string') AS other_cells,
    CASE count(DISTINCT nullif(kind, 'empty'))
        WHEN 0 THEN 'empty' WHEN 1 THEN min(nullif(kind, 'empty')) ELSE 'string'
        END AS inferred_type
FROM kinds
GROUP BY column_name, column_no
