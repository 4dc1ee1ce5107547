-- uses: prediction_table
SELECT model_name, prediction, least(greatest(floor(risk_score), 0), 20)::INT AS risk_bin,
    least(floor(probability * 20), 19)::INT AS probability_bin, count(*) AS points,
    count(DISTINCT ticker) AS tickers
FROM prediction_table
GROUP BY ALL
