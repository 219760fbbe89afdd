SELECT nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') AS host, ts, client_ip, method, url, status, bytes, request_time, user_agent, referer
FROM access_log
