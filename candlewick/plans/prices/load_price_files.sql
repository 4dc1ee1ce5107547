-- uses: strip_preamble, cast_numeric
SELECT path, line_no, ticker, dated.trade_date, typed.* EXCLUDE (path, line_no, trade_date)
FROM strip_preamble AS dated
JOIN cast_numeric AS typed USING (path, line_no)
JOIN price_headers USING (path)
