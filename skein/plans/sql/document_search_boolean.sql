WITH tk AS (SELECT doc_id, unnest(list_transform(regexp_extract_all(regexp_replace(text, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term, unnest(range(len(list_transform(regexp_extract_all(regexp_replace(text, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))))) AS position FROM documents)
, h AS (SELECT doc_id, count(DISTINCT term) FILTER (WHERE term IN ('the')) AS m,
                  count(DISTINCT term) FILTER (WHERE term IN ('and', 'of')) AS s,
                  count(DISTINCT term) FILTER (WHERE term IN ('with')) AS n FROM tk GROUP BY doc_id)
SELECT doc_id, CAST(m AS INTEGER) AS must_hits, CAST(s AS INTEGER) AS should_hits FROM h WHERE m = 1 AND s >= 0 AND n = 0
