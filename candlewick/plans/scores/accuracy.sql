-- uses: settled_scores
SELECT model_name, count(*) AS outcomes, avg(hit::INT) AS accuracy
FROM settled_scores
GROUP BY model_name
