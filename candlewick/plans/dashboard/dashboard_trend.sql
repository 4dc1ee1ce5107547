-- uses: price_series
SELECT * FROM price_series
