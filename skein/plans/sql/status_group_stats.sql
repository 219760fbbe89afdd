SELECT status, count(*) AS requests, avg(bytes) AS mean_bytes FROM access_log GROUP BY status
