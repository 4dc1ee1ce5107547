-- uses: prediction_table
SELECT model_name,
    count(*) FILTER (prediction = 1 AND target = 1) AS true_up,
    count(*) FILTER (prediction = 1 AND target = 0) AS false_up,
    count(*) FILTER (prediction = 0 AND target = 0) AS true_down,
    count(*) FILTER (prediction = 0 AND target = 1) AS false_down
FROM prediction_table
GROUP BY model_name
