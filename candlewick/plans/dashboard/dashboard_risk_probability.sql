-- uses: risk_probability
SELECT * FROM risk_probability
