-- uses: keyed_deliveries
WITH changed AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM keyed_deliveries)
    QUALIFY (close, high, low, open, volume) IS DISTINCT FROM lag((close, high, low, open, volume))
        OVER (PARTITION BY ticker, trade_date ORDER BY received_at, row_id))
SELECT ticker, trade_date, (row_number() OVER arrival)::INT AS version_no, row_id, close, high, low,
    open, volume, received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM changed
WINDOW arrival AS (PARTITION BY ticker, trade_date ORDER BY received_at, row_id)
