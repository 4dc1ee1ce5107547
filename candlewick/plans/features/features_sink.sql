-- uses: feature_table
SELECT * EXCLUDE (sma_20, sma_50, sma_200) FROM feature_table
