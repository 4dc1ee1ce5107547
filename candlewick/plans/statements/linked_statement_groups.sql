-- uses: statement_figures
WITH RECURSIVE links AS (
    SELECT a.path AS here, b.path AS there
    FROM statement_figures AS a JOIN statement_figures AS b USING (company)
    UNION
    SELECT a.path, b.path FROM statement_figures AS a JOIN statement_figures AS b USING (figures)),
reached (path, other) AS (
    SELECT path, path FROM statement_figures
    UNION
    SELECT path, there FROM reached JOIN links ON here = other)
SELECT path, company, group_path, count(*) OVER linked AS files,
    count(DISTINCT company) OVER linked AS companies
FROM statement_figures
JOIN (SELECT path, min(other) AS group_path FROM reached GROUP BY path) USING (path)
WINDOW linked AS (PARTITION BY group_path)
