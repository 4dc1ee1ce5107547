-- uses: settled_scores
SELECT DISTINCT model_name, probability AS threshold,
    (sum(target) OVER from_top)::BIGINT AS true_up,
    (sum(1 - target) OVER from_top)::BIGINT AS false_up,
    true_up / nullif(sum(target) OVER model, 0) AS tpr,
    false_up / nullif(sum(1 - target) OVER model, 0) AS fpr,
    true_up / (true_up + false_up) AS "precision"
FROM settled_scores
WINDOW model AS (PARTITION BY model_name),
    from_top AS (PARTITION BY model_name ORDER BY probability DESC)
