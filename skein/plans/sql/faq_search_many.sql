WITH q AS (SELECT DISTINCT change_id AS query_id, unnest(list_transform(regexp_extract_all(regexp_replace(ask, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term FROM faq_changes WHERE ask IS NOT NULL),
d AS (SELECT id, list_transform(regexp_extract_all(regexp_replace(ask, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks FROM faq WHERE ask IS NOT NULL),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
e AS (SELECT id, len(toks) AS dl, unnest(toks) AS term FROM d),
tf AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl FROM e GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
sc AS (SELECT q.query_id, tf.id, sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS score
       FROM q JOIN tf USING (term) JOIN df USING (term) CROSS JOIN st GROUP BY q.query_id, tf.id),
r AS (SELECT query_id, id, score, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM sc)
SELECT query_id, id, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
