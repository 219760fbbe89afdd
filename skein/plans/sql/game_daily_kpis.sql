WITH parsed AS (
  SELECT event_type, user_name,
         CAST(try_strptime(regexp_replace(event_time,
              '^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}:\d{2}:\d{2})$', '\1-\2-\3 \4'),
              '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM game_log
  WHERE regexp_full_match(event_time, '\d{4}年\d{1,2}月\d{1,2}日,[^,]*,\d{2}:\d{2}:\d{2}')
), timed AS (
  SELECT * FROM parsed WHERE day IS NOT NULL
), days AS (
  SELECT day,
         count(*) FILTER (WHERE event_type = '1') AS new_users,
         count(DISTINCT user_name) FILTER (WHERE event_type IN ('1', '2')) AS active_users
  FROM timed GROUP BY day
), regs AS (
  SELECT day, user_name, count(*) AS n FROM timed WHERE event_type = '1' GROUP BY day, user_name
), logins AS (
  SELECT DISTINCT day, user_name FROM timed WHERE event_type = '2'
), retained AS (
  SELECT l.day, sum(r.n) AS retained
  FROM logins l JOIN regs r ON r.user_name = l.user_name AND r.day = l.day - INTERVAL 1 DAY
  GROUP BY l.day
)
SELECT d.day,
       d.new_users,
       d.active_users,
       coalesce(r.retained, 0) AS retained,
       nullif(p.new_users, 0) AS cohort,
       coalesce(r.retained, 0) / nullif(p.new_users, 0) AS retention_rate
FROM days d
LEFT JOIN days p ON p.day = d.day - INTERVAL 1 DAY
LEFT JOIN retained r ON r.day = d.day
