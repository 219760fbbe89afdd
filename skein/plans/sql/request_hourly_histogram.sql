WITH b AS (
  SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests, avg(request_time) AS mean_time
  FROM access_log GROUP BY 1
), cal AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM b
)
SELECT cal.hour_start, coalesce(b.requests, 0) AS requests, b.mean_time
FROM cal LEFT JOIN b USING (hour_start)
