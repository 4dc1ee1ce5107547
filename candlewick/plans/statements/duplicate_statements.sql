-- uses: statement_figures
SELECT path, company, min(path) OVER copies AS first_path, count(*) OVER copies AS files,
    count(DISTINCT company) OVER copies AS companies,
    content = arg_min(content, path) OVER copies AS same_text
FROM statement_figures JOIN statement_files USING (path)
WINDOW copies AS (PARTITION BY figures)
QUALIFY files > 1
