-- uses: features_sink, chosen_tickers
SELECT * FROM features_sink JOIN chosen_tickers USING (ticker)
