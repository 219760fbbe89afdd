SELECT method, count(*) AS requests, sum(bytes) AS total_bytes, count(DISTINCT client_ip) AS clients
FROM access_log
GROUP BY method
