-- uses: filter_tickers
SELECT count(*) AS total_rows, avg(risk_score) AS avg_risk,
    printf('%.2f', round(avg(risk_score), 2)) AS avg_risk_text
FROM filter_tickers
