-- uses: bar_signals
SELECT window_start, count(*) AS bars, avg(risk_score) AS avg_risk, max(risk_score) AS max_risk
FROM (SELECT trade_date - unnest(range(7))::INT AS window_start, risk_score FROM bar_signals)
WHERE risk_score IS NOT NULL
GROUP BY window_start
