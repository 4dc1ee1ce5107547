-- uses: labelled_bars
SELECT ticker, count(*) AS feature_rows, avg(risk_score) AS avg_risk,
    median(risk_score) AS median_risk, max(risk_score) AS max_risk, avg(target) AS up_share,
    rank() OVER (ORDER BY round(avg(risk_score), 6) DESC) AS risk_rank
FROM labelled_bars
GROUP BY ticker
