SELECT DISTINCT nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') AS host FROM access_log WHERE nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') IS NOT NULL
