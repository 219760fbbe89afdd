SELECT classify_name, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, classify_name) AS INTEGER) AS rank
FROM faq WHERE classify_name IS NOT NULL GROUP BY classify_name ORDER BY rows DESC, classify_name LIMIT 10
