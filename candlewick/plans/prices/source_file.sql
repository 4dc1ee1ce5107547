-- uses: price_headers
SELECT path, line_no, line
FROM price_file_lines JOIN price_headers USING (path)
WHERE line_no > 1 AND line <> ''
