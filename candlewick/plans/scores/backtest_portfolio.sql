-- uses: current_scores, bar_signals
WITH candidates AS (
    SELECT model_name, ticker, trade_date, prediction = 1 AS held,
        CASE WHEN next_close > 0 THEN next_close / close - 1 ELSE 0 END AS gain,
        dense_rank() OVER (PARTITION BY model_name ORDER BY trade_date) AS day_no
    FROM current_scores JOIN bar_signals USING (ticker, trade_date)
    WHERE close > 0),
days AS (
    SELECT today.model_name, today.trade_date, count(*) FILTER (today.held) AS positions,
        count(*) FILTER (today.held AND yesterday.held IS NOT TRUE) AS entries,
        coalesce(avg(today.gain) FILTER (today.held), 0) AS day_return,
        avg(today.gain) AS benchmark_return
    FROM candidates today LEFT JOIN candidates yesterday
        ON yesterday.model_name = today.model_name AND yesterday.ticker = today.ticker
        AND yesterday.day_no = today.day_no - 1
    GROUP BY ALL),
compounded AS (
    SELECT *, product(1 + day_return) OVER so_far AS equity,
        product(1 + benchmark_return) OVER so_far AS benchmark_equity
    FROM days
    WINDOW so_far AS (PARTITION BY model_name ORDER BY trade_date))
SELECT model_name, trade_date, positions, entries, day_return, equity,
    1 - equity / greatest(1, max(equity) OVER (PARTITION BY model_name ORDER BY trade_date))
        AS drawdown,
    benchmark_equity
FROM compounded
