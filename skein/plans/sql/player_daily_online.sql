WITH events AS (
  SELECT DISTINCT user_name, event_type,
    try_strptime(regexp_replace(event_time, ',[^,]*,', ','), '%Y年%-m月%-d日,%H:%M:%S') AS t
  FROM game_log WHERE event_type IN ('2', '3')
), following AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(t) OVER w AS next_t
  FROM events WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY t, event_type DESC)
), shares AS (
  SELECT user_name, CAST(day AS DATE) AS day,
    date_diff('second', greatest(t, day), least(next_t, day + INTERVAL 1 DAY)) AS seconds
  FROM (
    SELECT *, unnest(generate_series(date_trunc('day', t), date_trunc('day', next_t), INTERVAL 1 DAY)) AS day
    FROM following WHERE event_type = '2' AND next_type = '3'
  )
)
SELECT user_name, day, CAST(sum(seconds) AS BIGINT) AS online_seconds, count(*) AS stays
FROM shares WHERE seconds > 0 GROUP BY user_name, day
