-- uses: settled_scores
SELECT model_name, least(floor(probability * 10), 9)::INT AS bin, count(*) AS outcomes,
    avg(probability) AS avg_probability, avg(target) AS up_share,
    avg((probability - target) ** 2) AS brier
FROM settled_scores
GROUP BY model_name, bin
