WITH r AS (SELECT id, ask, pure_text_answer FROM faq WHERE ask IS NOT NULL AND pure_text_answer IS NOT NULL),
a AS (SELECT id, ch, count(*) AS x FROM (SELECT id, unnest(regexp_extract_all(ask, '(?s).')) AS ch FROM r) GROUP BY ALL),
b AS (SELECT id, ch, count(*) AS y FROM (SELECT id, unnest(regexp_extract_all(pure_text_answer, '(?s).')) AS ch FROM r) GROUP BY ALL),
s AS (SELECT id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy FROM a JOIN b USING (id, ch) GROUP BY id)
SELECT id, CAST(n AS INTEGER) AS shared_chars,
       CASE WHEN sqrt((sxx - sx*sx/n) * (syy - sy*sy/n)) = 0 THEN 0.0
            ELSE (sxy - sx*sy/n) / sqrt((sxx - sx*sx/n) * (syy - sy*sy/n)) END AS pearson
FROM s
