-- uses: settled_scores
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_bars,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
    count(*) FILTER (NOT (a.hit OR b.hit)) AS both_wrong,
    avg(abs(a.probability - b.probability)) AS avg_gap
FROM settled_scores AS a JOIN settled_scores AS b USING (ticker, trade_date)
WHERE a.model_name < b.model_name
GROUP BY model_a, model_b
