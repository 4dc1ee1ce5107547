-- The rank-sum form of the AUC, with tied scores sharing their mean rank.
-- uses: settled_scores
SELECT model_name,
    coalesce((sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
        / nullif(sum(target) * sum(1 - target), 0), 0.5) AS roc_auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM settled_scores
    WINDOW ascending AS (PARTITION BY model_name ORDER BY probability))
GROUP BY model_name
