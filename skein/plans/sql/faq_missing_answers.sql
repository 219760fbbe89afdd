SELECT id, ask, answer IS NULL AS no_answer, classify_name IS NULL AS no_category FROM faq
WHERE answer IS NULL OR classify_name IS NULL
