-- uses: settled_scores
SELECT model_name, trade_date,
    count(*) FILTER (prediction = 1 AND hit) AS true_up,
    count(*) FILTER (prediction = 1 AND NOT hit) AS false_up,
    count(*) FILTER (prediction = 0 AND hit) AS true_down,
    count(*) FILTER (prediction = 0 AND NOT hit) AS false_down
FROM settled_scores
GROUP BY model_name, trade_date
