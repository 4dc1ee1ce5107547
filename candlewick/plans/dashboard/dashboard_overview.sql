-- uses: covered_tickers, labelled_bars
SELECT selection_id, count(risk_score) AS total_rows, avg(risk_score) AS avg_risk,
    printf('%.2f', round(avg(risk_score), 2)) AS avg_risk_text
FROM selections
LEFT JOIN covered_tickers USING (selection_id)
LEFT JOIN labelled_bars USING (ticker)
GROUP BY selection_id
