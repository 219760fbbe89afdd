WITH t AS (SELECT id, coalesce(list_filter(list_transform(string_split(valid_term, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), lambda x: x <> ''), []) AS terms FROM faq)
SELECT id, terms, array_to_string(terms, '|') AS joined, CAST(len(terms) AS INTEGER) AS n FROM t
