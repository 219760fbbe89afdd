WITH t AS (SELECT user_name, CAST(CASE WHEN regexp_full_match(event_time, '\d{4}年\d{1,2}月\d{1,2}日,[^,]*,\d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(event_time, '^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}):(\d{2}):(\d{2})$', '\1-\2-\3 \4:\5:\6'), '%Y-%m-%d %H:%M:%S') END AS DATE) AS d FROM game_log),
s AS (SELECT user_name, min(d) AS f, max(d) AS l FROM t WHERE d IS NOT NULL GROUP BY 1 HAVING max(d) > min(d)),
k AS (SELECT user_name, f, unnest(generate_series(0, CAST((l - f - 1) // 7 AS BIGINT))) AS k FROM s)
SELECT user_name, CAST(f + CAST(7 * k AS INTEGER) AS DATE) AS period_start, count(*) OVER (PARTITION BY user_name) AS periods FROM k
