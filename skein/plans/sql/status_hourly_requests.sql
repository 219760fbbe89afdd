WITH c AS (SELECT status, date_trunc('hour', ts) AS hour_start, count(*) AS requests FROM access_log GROUP BY ALL),
cal AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c),
grid AS (SELECT s.status, cal.hour_start FROM cal, (SELECT DISTINCT status FROM c) s)
SELECT g.status, g.hour_start, coalesce(c.requests, 0) AS requests FROM grid g LEFT JOIN c USING (status, hour_start)
