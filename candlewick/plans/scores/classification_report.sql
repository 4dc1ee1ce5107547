-- uses: settled_scores
WITH classes AS (
    SELECT model_name, class::VARCHAR AS label,
        coalesce(avg(hit::INT) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg(hit::INT) FILTER (target = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (target = class) AS support
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class FROM settled_scores)
    GROUP BY model_name, class)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg(hit::INT), count(*)
FROM settled_scores
GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY model_name
