SELECT count(*) AS rows, CAST(sum(bytes) AS BIGINT) AS total_bytes, min(request_time) AS min_time,
       max(request_time) AS max_time, min(ts) AS first_ts, max(ts) AS last_ts
FROM access_log
