SELECT date_trunc('hour', ts) AS hour_start, count(request_time) AS n,
  quantile_cont(request_time, 0.01) AS p1, quantile_cont(request_time, 0.05) AS p5,
  quantile_cont(request_time, 0.25) AS p25, quantile_cont(request_time, 0.50) AS p50,
  quantile_cont(request_time, 0.75) AS p75, quantile_cont(request_time, 0.95) AS p95,
  quantile_cont(request_time, 0.99) AS p99
FROM access_log WHERE request_time IS NOT NULL GROUP BY 1
