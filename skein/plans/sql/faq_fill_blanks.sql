WITH first AS (SELECT state AS s FROM faq ORDER BY id LIMIT 1)
SELECT id,
       CASE WHEN classify_name IS NULL OR regexp_full_match(classify_name, '[\s\p{Z}]*') THEN '未分类' ELSE classify_name END AS classify_name,
       coalesce(answer, '') AS answer,
       CASE WHEN state IS NULL OR regexp_full_match(state, '[\s\p{Z}]*') THEN '1' ELSE state END AS state,
       state IS NOT DISTINCT FROM (SELECT s FROM first) AS same_state_as_first
FROM faq
