-- uses: price_headers
SELECT path, column_name, list_position(header, heading) AS column_no, heading
FROM (
    SELECT *,
        unnest([date_heading, 'Close', 'High', 'Low', 'Open', 'Volume', '20_SMA', '50_SMA',
            '200_SMA']) AS heading,
        unnest(['trade_date', 'close', 'high', 'low', 'open', 'volume', 'sma_20', 'sma_50',
            'sma_200']) AS column_name
    FROM price_headers)
WHERE column_no IS NOT NULL
