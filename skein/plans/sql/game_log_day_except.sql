WITH t AS (SELECT event_type, user_name, server, CAST(CASE WHEN regexp_full_match(event_time, '\d{4}年\d{1,2}月\d{1,2}日,[^,]*,\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(event_time, '^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}):(\d{2}):(\d{2})$', '\1-\2-\3 \4:\5:\6'), '%Y-%m-%d %H:%M:%S') END AS DATE) AS d FROM game_log),
a AS (SELECT event_type, user_name, server, count(*) AS m FROM t WHERE d = DATE '2026-03-10' GROUP BY ALL),
b AS (SELECT event_type, user_name, server, count(*) AS n FROM t WHERE d = DATE '2026-03-11' GROUP BY ALL),
j AS (SELECT coalesce(a.event_type, b.event_type) AS event_type, coalesce(a.user_name, b.user_name) AS user_name,
             coalesce(a.server, b.server) AS server, coalesce(m, 0) AS m, coalesce(n, 0) AS n
      FROM a FULL JOIN b ON a.event_type IS NOT DISTINCT FROM b.event_type AND a.user_name IS NOT DISTINCT FROM b.user_name
                         AND a.server IS NOT DISTINCT FROM b.server)
SELECT event_type, user_name, server, m - n AS occurrences FROM j WHERE m > n
