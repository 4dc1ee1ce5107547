-- uses: statement_cells
WITH newest AS (
    SELECT *
    FROM statement_cells
    QUALIFY rank() OVER (PARTITION BY company ORDER BY modified_at DESC, path DESC) = 1
        AND period_index = max(period_index) OVER (PARTITION BY path, period_end)),
years AS (
    SELECT company, period_end,
        max(amount) FILTER (line_no = 2) AS sales,
        max(amount) FILTER (line_no = 15) AS net_profit,
        max(amount) FILTER (line_no = 28) AS borrowings,
        max(amount) FILTER (line_no = 35) AS total_assets,
        max(amount) FILTER (line_no = 42) AS operating_cash
    FROM newest
    WHERE period_end IS NOT NULL
    GROUP BY company, period_end)
SELECT *, net_profit::DOUBLE / nullif(sales, 0) AS net_margin,
    (sales - lag(sales) OVER ascending)::DOUBLE / nullif(lag(sales) OVER ascending, 0)
        AS sales_growth
FROM years
WINDOW ascending AS (PARTITION BY company ORDER BY period_end)
