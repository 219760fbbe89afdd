SELECT CAST(row_number() OVER (ORDER BY request_time DESC, ts, url NULLS FIRST) AS INTEGER) AS position,
       ts, client_ip, url, request_time
FROM access_log WHERE status = 200 AND request_time IS NOT NULL
ORDER BY request_time DESC, ts, url NULLS FIRST LIMIT 20
