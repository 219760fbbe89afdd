WITH p AS (SELECT DISTINCT split_part(key, ':', 1) AS prefix FROM counter_ops),
parts AS (SELECT prefix, list_filter(regexp_split_to_array(prefix, '[_\-]'), lambda x: x <> '') AS ps FROM p)
SELECT prefix,
  array_to_string(list_transform(ps, lambda x, i: CASE WHEN i = 1 THEN lower(x) ELSE upper(x[1]) || lower(x[2:]) END), '') AS lower_camel,
  array_to_string(list_transform(ps, lambda x: upper(x[1]) || lower(x[2:])), '') AS upper_camel
FROM parts
