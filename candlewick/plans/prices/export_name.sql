SELECT path, path[:-6] || '.csv' AS csv_name
FROM workbooks
WHERE NOT contains(path, '/') AND ends_with(path, '.xlsx')
