-- uses: settled_scores
SELECT DISTINCT model_name, trade_date,
    count(*) OVER today AS outcomes, avg(hit::INT) OVER today AS accuracy,
    count(*) OVER recent AS outcomes_30d, avg(hit::INT) OVER recent AS accuracy_30d
FROM settled_scores
WINDOW today AS (PARTITION BY model_name, trade_date),
    recent AS (PARTITION BY model_name ORDER BY trade_date RANGE INTERVAL 29 DAYS PRECEDING)
