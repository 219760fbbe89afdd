WITH RECURSIVE t(id, root_id, depth, path) AS (
  SELECT id, id, 0, id FROM categories WHERE pid IS NULL OR pid NOT IN (SELECT id FROM categories)
  UNION ALL
  SELECT c.id, t.root_id, t.depth + 1, t.path || '/' || c.id FROM categories c JOIN t ON c.pid = t.id WHERE t.depth < 70
)
SELECT id, root_id, CAST(depth AS INTEGER) AS depth, path FROM t
