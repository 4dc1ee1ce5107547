-- uses: feature_etl
SELECT * FROM feature_etl
