-- uses: covered_tickers, features_sink
SELECT selection_id,
    (row_number() OVER (PARTITION BY selection_id ORDER BY ticker, trade_date))::INT AS row_no,
    features_sink.*
FROM covered_tickers JOIN features_sink USING (ticker)
QUALIFY row_no <= 100
