-- uses: bar_signals
WITH runs AS (
    SELECT *, lag(bullish_ma) OVER history AS flag_before,
        row_number() OVER history
            - row_number() OVER (PARTITION BY ticker, bullish_ma ORDER BY trade_date) AS run_no
    FROM bar_signals
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, bullish_ma,
    count(*) AS bars, arg_min(close, trade_date) AS start_close,
    arg_max(close, trade_date) AS end_close,
    arg_min(flag_before IS NOT NULL, trade_date) AS crossover
FROM runs
WHERE bullish_ma IS NOT NULL
GROUP BY ticker, bullish_ma, run_no
