-- uses: labelled_bars
SELECT trade_date, count(*) AS tickers, avg(risk_score) AS avg_risk, avg(target) AS up_share,
    count(bullish_ma) AS flagged, avg(bullish_ma) AS bullish_share
FROM labelled_bars
GROUP BY trade_date
