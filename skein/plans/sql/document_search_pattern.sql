WITH tk AS (SELECT doc_id, unnest(list_transform(regexp_extract_all(regexp_replace(text, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term, unnest(range(len(list_transform(regexp_extract_all(regexp_replace(text, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))))) AS position FROM documents)
SELECT term, doc_id, CAST(count(*) AS INTEGER) AS tf FROM tk WHERE term LIKE 'th%' GROUP BY ALL
