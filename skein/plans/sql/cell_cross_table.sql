WITH l AS (SELECT row_key, qualifier, decode(value) AS text FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq_id DESC) AS v FROM cell_puts WHERE family = 'info'
) WHERE v = 1)
SELECT row_key, max(text) FILTER (WHERE qualifier = 'name') AS name, max(text) FILTER (WHERE qualifier = 'city') AS city,
       max(text) FILTER (WHERE qualifier = 'age') AS age, max(text) FILTER (WHERE qualifier = 'email') AS email
FROM l GROUP BY row_key
