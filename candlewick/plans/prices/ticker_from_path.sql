SELECT path, regexp_extract(path, '([^/]+)_technicals\.csv$', 1) AS ticker FROM price_files
