-- The well-formed price files with the cells of their first line.
-- uses: price_file_lines, ticker_from_path
SELECT path, ticker, cells AS header,
    CASE WHEN list_contains(cells, 'Price') THEN 'Price' ELSE 'Date' END AS date_heading
FROM price_file_lines JOIN ticker_from_path USING (path)
WHERE line_no = 1 AND ticker <> '' AND list_has_any(cells, ['Price', 'Date'])
    AND list_has_all(cells, ['Open', 'High', 'Low', 'Close'])
