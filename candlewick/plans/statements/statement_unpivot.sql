-- uses: load_statements
SELECT * FROM load_statements
