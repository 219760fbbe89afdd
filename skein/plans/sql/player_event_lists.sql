WITH t AS (
  SELECT user_name, TRY_CAST(trim(event_type) AS INTEGER) AS code, CASE WHEN regexp_full_match(event_time, '\d{4}年\d{1,2}月\d{1,2}日,[^,]*,\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(event_time, '^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}):(\d{2}):(\d{2})$', '\1-\2-\3 \4:\5:\6'), '%Y-%m-%d %H:%M:%S') END AS ts FROM game_log
)
SELECT user_name, count(*) AS n, list(code ORDER BY ts, code) AS events
FROM t WHERE ts IS NOT NULL AND code IS NOT NULL GROUP BY user_name
