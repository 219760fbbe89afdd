SELECT position, ts, client_ip, url, status FROM (
  SELECT *, row_number() OVER (ORDER BY ts, client_ip NULLS FIRST, url NULLS FIRST, user_agent NULLS FIRST) - 1 AS position
  FROM access_log
) WHERE position >= 100 AND position < 110
