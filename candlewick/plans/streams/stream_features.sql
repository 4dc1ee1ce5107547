-- uses: feature_table
SELECT * FROM feature_table
