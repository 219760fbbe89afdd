WITH kept AS (SELECT id, ask FROM faq WHERE id NOT IN (SELECT id FROM faq_changes WHERE op = 'delete')
                AND NOT coalesce(state = '0', false))
SELECT id, ask, (SELECT count(*) FROM faq) - (SELECT count(*) FROM kept) AS deleted_total FROM kept
