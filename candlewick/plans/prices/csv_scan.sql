-- uses: price_headers
SELECT path, line_no,
    coalesce(cells[list_position(header, date_heading)], '') AS trade_date,
    coalesce(cells[list_position(header, 'Close')], '') AS close,
    coalesce(cells[list_position(header, 'High')], '') AS high,
    coalesce(cells[list_position(header, 'Low')], '') AS low,
    coalesce(cells[list_position(header, 'Open')], '') AS open,
    coalesce(cells[list_position(header, 'Volume')], '') AS volume,
    coalesce(cells[list_position(header, '20_SMA')], '') AS sma_20,
    coalesce(cells[list_position(header, '50_SMA')], '') AS sma_50,
    coalesce(cells[list_position(header, '200_SMA')], '') AS sma_200
FROM price_file_lines JOIN price_headers USING (path)
WHERE line_no > 1 AND line <> ''
