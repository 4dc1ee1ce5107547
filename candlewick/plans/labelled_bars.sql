-- The feature rows: bars with a risk score and a label.
-- uses: bar_signals
SELECT * FROM bar_signals WHERE risk_score IS NOT NULL AND target IS NOT NULL
