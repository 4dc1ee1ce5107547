-- uses: bar_signals
SELECT trade_date,
    (row_number() OVER (PARTITION BY trade_date ORDER BY risk_score DESC, ticker))::INT AS place,
    ticker, risk_score, avg(risk_score) OVER (PARTITION BY trade_date) AS market_risk
FROM bar_signals
WHERE risk_score IS NOT NULL
QUALIFY place <= 5
