SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (ticker IS NULL OR trade_date IS NULL) AS keyless,
    count(*) FILTER (received_at::DATE > trade_date) AS late,
    count(*) FILTER (
        (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE)
        AS unpriced,
    max(received_at::DATE - trade_date)::INT AS max_delay_days
FROM (SELECT DISTINCT ON (row_id) * FROM daily_bars)
GROUP BY hour_start
