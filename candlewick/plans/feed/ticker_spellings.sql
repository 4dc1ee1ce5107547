-- uses: feed_bars
SELECT ticker, count(*) AS bars,
    first(ticker) OVER (symbol ORDER BY count(*) DESC, ticker) AS main_spelling,
    count(*) OVER symbol AS spellings
FROM feed_bars
GROUP BY ticker
WINDOW symbol AS (PARTITION BY upper(trim(ticker, ' ')))
QUALIFY spellings > 1
