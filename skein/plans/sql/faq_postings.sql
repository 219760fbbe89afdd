WITH fl AS (
  SELECT 'ask' AS field, id, list_transform(regexp_extract_all(regexp_replace(ask, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks FROM faq WHERE ask IS NOT NULL
  UNION ALL SELECT 'pure_text_answer' AS field, id, list_transform(regexp_extract_all(regexp_replace(pure_text_answer, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks FROM faq WHERE pure_text_answer IS NOT NULL
), e AS (SELECT field, id, len(toks) AS field_len, unnest(toks) AS term, unnest(range(len(toks))) AS pos FROM fl),
p AS (SELECT field, term, id, CAST(count(*) AS INTEGER) AS tf, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions,
             CAST(any_value(field_len) AS INTEGER) AS field_len FROM e GROUP BY field, term, id)
SELECT field, term, id, tf, positions, field_len, count(*) OVER (PARTITION BY field, term) AS df FROM p
