WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS opens
  FROM access_log WHERE client_ip IS NOT NULL
  WINDOW w AS (PARTITION BY client_ip ORDER BY ts)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY ts) AS visit FROM marked
)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, count(DISTINCT url) AS pages
FROM numbered GROUP BY client_ip, visit
