SELECT c.id, f.id IS NOT NULL AS found, f.ask, f.classify_name
FROM (SELECT DISTINCT id FROM faq_changes) c LEFT JOIN faq f USING (id)
