-- uses: labelled_bars
SELECT ticker, trade_date, close, risk_score, target FROM labelled_bars
