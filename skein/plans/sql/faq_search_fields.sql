WITH q AS (SELECT DISTINCT unnest(list_transform(regexp_extract_all(regexp_replace('密码锁定', '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term),
d AS (SELECT 'ask' AS field, 2.0 AS boost, id, list_transform(regexp_extract_all(regexp_replace(ask, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks FROM faq WHERE ask IS NOT NULL
      UNION ALL SELECT 'pure_text_answer', 1.0, id, list_transform(regexp_extract_all(regexp_replace(pure_text_answer, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t)) FROM faq WHERE pure_text_answer IS NOT NULL),
st AS (SELECT field, count(*) AS n, avg(len(toks)) AS avgdl FROM d GROUP BY field),
e AS (SELECT field, boost, id, len(toks) AS dl, unnest(toks) AS term FROM d),
tf AS (SELECT field, id, term, count(*) AS tf, any_value(dl) AS dl, any_value(boost) AS boost FROM e WHERE term IN (SELECT term FROM q) GROUP BY ALL),
df AS (SELECT field, term, count(*) AS df FROM tf GROUP BY ALL),
s AS (SELECT tf.id, sum(tf.boost * ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS score
      FROM tf JOIN df USING (field, term) JOIN st USING (field) GROUP BY tf.id)
SELECT id, score, CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank
FROM s ORDER BY round(score, 6) DESC, id LIMIT 10
