WITH t AS (SELECT DISTINCT event_time FROM game_log WHERE event_time IS NOT NULL),
p AS (SELECT event_time, CASE WHEN regexp_full_match(event_time, '\d{4}年\d{1,2}月\d{1,2}日,[^,]*,\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(event_time, '^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}):(\d{2}):(\d{2})$', '\1-\2-\3 \4:\5:\6'), '%Y-%m-%d %H:%M:%S') END AS ts FROM t)
SELECT event_time, ts, epoch_ms(ts) AS epoch_ms, strftime(ts, '%Y-%m-%d %H:%M:%S') AS iso, strftime(ts, '%Y%m%d') AS day_text FROM p
