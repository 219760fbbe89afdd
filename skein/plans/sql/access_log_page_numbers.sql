SELECT CAST(floor((row_number() OVER (ORDER BY ts, client_ip NULLS FIRST, url NULLS FIRST, user_agent NULLS FIRST) - 1) / 20) + 1 AS BIGINT) AS page,
       ts, client_ip, url
FROM access_log
