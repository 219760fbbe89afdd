SELECT ts, client_ip, url, request_time FROM access_log
WHERE ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-12 00:00:00+00'
  AND request_time >= 100 AND request_time < 500
