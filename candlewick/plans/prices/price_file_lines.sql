-- Every line of the top-level CSV files in the price folder, with its trimmed cells.
SELECT path, line_no, line,
    [CASE WHEN regexp_full_match(trim(cell, ' '), '"([^"]|"")*"')
        THEN trim(replace(trim(cell, ' ')[2:-2], '""', '"'), ' ') ELSE trim(cell, ' ') END
        FOR cell IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS cells
FROM (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT path,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM price_files
        WHERE NOT contains(path, '/') AND ends_with(path, '.csv')))
