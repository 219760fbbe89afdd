WITH b AS (
  SELECT date_trunc('hour', ts) AS hour_start, avg(request_time) AS mean_time FROM access_log GROUP BY 1
), cal AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM b
), s AS (
  SELECT cal.hour_start, b.mean_time FROM cal LEFT JOIN b USING (hour_start)
)
SELECT hour_start, mean_time,
       avg(mean_time) OVER (ORDER BY hour_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS moving_mean
FROM s
