WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL),
f AS (SELECT vec_id, v, list_filter(v, lambda x: x IS NOT NULL) AS vals FROM e)
SELECT vec_id, CAST(len(v) AS INTEGER) AS n, list_min(vals) AS min, list_max(vals) AS max,
       CAST(list_position(v, list_max(vals)) - 1 AS INTEGER) AS argmax, list_sum(vals) AS total,
       list_slice(list_sort(vals, 'DESC'), 1, 3) AS top3, list_bool_or(list_transform(vals, lambda x: x < 0)) AS has_negative
FROM f
