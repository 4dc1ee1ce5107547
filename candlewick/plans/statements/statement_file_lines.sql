-- Every line of the files in the statement folder, with its unquoted cells.
SELECT path, line_no,
    [CASE WHEN regexp_full_match(trim(cell, ' '), '"([^"]|"")*"')
        THEN replace(trim(cell, ' ')[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS cells
FROM (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT path,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM statement_files))
