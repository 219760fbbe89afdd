SELECT user_name, max(level) AS max_level,
       row_number() OVER (ORDER BY max(level) DESC, user_name) AS position
FROM game_log WHERE level IS NOT NULL GROUP BY user_name
