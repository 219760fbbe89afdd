WITH t AS (
  SELECT user_name, server, TRY_CAST(trim(event_type) AS INTEGER) AS event_code, CASE WHEN regexp_full_match(event_time, '\d{4}年\d{1,2}月\d{1,2}日,[^,]*,\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(event_time, '^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}):(\d{2}):(\d{2})$', '\1-\2-\3 \4:\5:\6'), '%Y-%m-%d %H:%M:%S') END AS event_ts, level FROM game_log
)
SELECT user_name, server, event_code, event_ts, level,
       event_ts IS NOT NULL AND event_code IS NOT NULL AND user_name IS NOT NULL AS valid,
       CASE WHEN event_ts IS NULL THEN 'bad_time' WHEN event_code IS NULL THEN 'bad_type'
            WHEN user_name IS NULL THEN 'no_user' END AS reason
FROM t
