SELECT CAST(floor(bytes / 1024) * 1024 AS BIGINT) AS bucket, count(*) AS requests
FROM access_log WHERE bytes > 0 GROUP BY 1
