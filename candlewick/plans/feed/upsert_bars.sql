-- uses: feed_bars
SELECT ticker, trade_date, row_id, close, high, low, open, volume FROM feed_bars
