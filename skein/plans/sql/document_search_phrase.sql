WITH tk AS (SELECT doc_id, unnest(list_transform(regexp_extract_all(regexp_replace(text, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term, unnest(range(len(list_transform(regexp_extract_all(regexp_replace(text, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))))) AS position FROM documents)
SELECT a.doc_id, CAST(a.position AS INTEGER) AS start FROM tk a JOIN tk b ON a.doc_id = b.doc_id AND b.position = a.position + 1
WHERE a.term = 'of' AND b.term = 'the'
