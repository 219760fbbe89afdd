WITH dict AS (SELECT DISTINCT w AS word FROM (SELECT regexp_replace(unnest(string_split(valid_term, ',')), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS w FROM faq) WHERE w <> ''),
pos AS (SELECT id, ask, unnest(range(length(ask))) AS start FROM faq)
SELECT p.id, CAST(p.start AS INTEGER) AS start, CAST(p.start + length(d.word) AS INTEGER) AS "end", d.word
FROM pos p JOIN dict d ON substring(p.ask, p.start + 1, length(d.word)) = d.word AND p.start + length(d.word) <= length(p.ask)
