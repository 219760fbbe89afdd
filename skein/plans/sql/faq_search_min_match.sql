WITH q AS (SELECT DISTINCT unnest(list_transform(regexp_extract_all(regexp_replace('怎么贷款', '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term),
d AS (SELECT id, ask, answer, list_transform(regexp_extract_all(regexp_replace(ask, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks FROM faq WHERE ask IS NOT NULL),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
e AS (SELECT id, len(toks) AS dl, unnest(toks) AS term FROM d),
tf AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl FROM e WHERE term IN (SELECT term FROM q) GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT tf.id, count(*) AS matched,
             sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS score
      FROM tf JOIN df USING (term) CROSS JOIN st GROUP BY tf.id)
SELECT s.id, d.ask, d.answer, CAST(s.matched AS INTEGER) AS matched_terms, s.score,
       CAST(row_number() OVER (ORDER BY round(s.score, 6) DESC, s.id) AS INTEGER) AS rank
FROM s JOIN d USING (id) WHERE s.matched >= greatest(1, floor(0.8 * (SELECT count(*) FROM q)))
ORDER BY round(s.score, 6) DESC, s.id LIMIT 10
