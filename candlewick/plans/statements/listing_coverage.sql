-- uses: keyed_deliveries, statement_statuses
SELECT ticker, company,
    CASE WHEN listings.ticker IS NULL THEN 'unlisted'
        WHEN company IS NULL THEN 'no_company'
        WHEN company NOT IN (SELECT company FROM statement_statuses WHERE status = 'ok')
            THEN 'no_statement'
        WHEN traded.ticker IS NULL THEN 'no_bars'
        ELSE 'linked' END AS status
FROM listings FULL JOIN (SELECT DISTINCT ticker FROM keyed_deliveries) AS traded USING (ticker)
