-- uses: ticker_history
SELECT ticker, trade_date, unnest(['close', 'sma_50', 'sma_200']) AS series, point_no,
    unnest([close, sma_50, sma_200]) AS value
FROM ticker_history
