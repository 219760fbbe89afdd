WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+'), lambda x: x <> '') AS terms FROM documents),
d AS (SELECT * FROM t WHERE len(terms) > 0),
n AS (SELECT count(*) AS n FROM d),
e AS (SELECT doc_id, len(terms) AS l, unnest(terms) AS term FROM d),
tf AS (SELECT doc_id, term, count(*) AS tf, any_value(l) AS l FROM e GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
, w AS (SELECT doc_id, term, ln(1 + tf / l) * ln(floor(n / df)) AS weight FROM tf JOIN df USING (term) CROSS JOIN n),
k AS (SELECT doc_id, term, weight, round(sum(weight) OVER (PARTITION BY doc_id ORDER BY weight DESC, term ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                / sum(weight) OVER (PARTITION BY doc_id), 9) AS cum_share FROM w WHERE weight <> 0)
SELECT doc_id, term, weight, cum_share FROM k WHERE cum_share <= 0.8
