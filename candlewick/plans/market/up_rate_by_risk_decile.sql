-- uses: labelled_bars
SELECT decile, count(*) AS feature_rows, min(risk_score) AS min_risk, max(risk_score) AS max_risk,
    avg(target) AS up_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY risk_score) - 1) // count(*) OVER ())::INT AS decile
    FROM labelled_bars)
GROUP BY decile
