-- uses: feed_bars, annual_fundamentals
SELECT ticker, trade_date, close, listings.company, period_end, sales, net_profit
FROM feed_bars
LEFT JOIN listings USING (ticker)
LEFT JOIN annual_fundamentals AS annual
    ON annual.company = listings.company AND period_end < trade_date
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY period_end DESC) = 1
