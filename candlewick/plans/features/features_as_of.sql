-- uses: past_features
SELECT * EXCLUDE (moment) FROM past_features WHERE moment = TIMESTAMP '2025-07-01'
