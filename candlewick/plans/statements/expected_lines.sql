-- The section and label of lines 2 to 47.
SELECT line_no,
    CASE WHEN line_no <= 16 THEN 'annual_income' WHEN line_no <= 25 THEN 'quarterly_income'
        WHEN line_no <= 30 THEN 'liabilities' WHEN line_no <= 35 THEN 'assets'
        WHEN line_no <= 41 THEN 'balance_notes' WHEN line_no <= 45 THEN 'cash_flow'
        ELSE 'market' END AS section,
    item
FROM (
    SELECT unnest(range(2, 48))::INT AS line_no, unnest([
        'Sales', 'Raw Material Cost', 'Change in Inventory', 'Power and Fuel', 'Other Mfr. Exp',
        'Employee Cost', 'Selling and admin', 'Other Expenses', 'Other Income', 'Depreciation',
        'Interest', 'Profit before tax', 'Tax', 'Net profit', 'Dividend Amount',
        'Sales', 'Expenses', 'Other Income', 'Depreciation', 'Interest', 'Profit before tax', 'Tax',
        'Net profit', 'Operating Profit',
        'Equity Share Capital', 'Reserves', 'Borrowings', 'Other Liabilities', 'Total',
        'Net Block', 'Capital Work in Progress', 'Investments', 'Other Assets', 'Total',
        'Receivables', 'Inventory', 'Cash & Bank', 'No. of Equity Shares', 'New Bonus Shares',
        'Face value',
        'Cash from Operating Activity', 'Cash from Investing Activity',
        'Cash from Financing Activity', 'Net Cash Flow',
        'PRICE:', 'Adjusted Equity Shares in Cr']) AS item)
