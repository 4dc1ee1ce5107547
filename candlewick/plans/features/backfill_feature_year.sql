-- uses: feature_table
SELECT * FROM feature_table WHERE year(trade_date) = 2024
