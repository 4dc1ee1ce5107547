-- uses: keyed_deliveries
SELECT ticker, trade_date, row_id, (high - low) / nullif(open, 0) * 100 AS risk_score,
    received_at AS alerted_at
FROM keyed_deliveries
WHERE risk_score > 8
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at, row_id) = 1
