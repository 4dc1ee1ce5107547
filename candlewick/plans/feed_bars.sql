-- The latest delivery of each bar.
-- uses: keyed_deliveries
SELECT *
FROM keyed_deliveries
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY received_at DESC, row_id DESC) = 1
