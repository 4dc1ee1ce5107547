-- uses: labelled_bars
SELECT DISTINCT ticker FROM labelled_bars
