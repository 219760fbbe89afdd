SELECT id, pid, name FROM categories WHERE pid IS NULL OR pid NOT IN (SELECT id FROM categories)
