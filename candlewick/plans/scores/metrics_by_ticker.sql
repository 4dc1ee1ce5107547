-- uses: settled_scores
SELECT model_name, ticker, count(*) AS outcomes, avg(hit::INT) AS accuracy,
    greatest(avg(target), avg(1 - target)) AS baseline_accuracy,
    coalesce((sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
        / nullif(sum(target) * sum(1 - target), 0), 0.5) AS roc_auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM settled_scores
    WINDOW ascending AS (PARTITION BY model_name, ticker ORDER BY probability))
GROUP BY model_name, ticker
