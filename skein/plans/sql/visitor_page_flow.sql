WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS opens
  FROM access_log WHERE client_ip IS NOT NULL
  WINDOW w AS (PARTITION BY client_ip ORDER BY ts)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY ts) AS visit FROM marked
), steps AS (
  SELECT client_ip, url AS from_url, lead(url) OVER (PARTITION BY client_ip, visit ORDER BY ts, url) AS to_url
  FROM numbered WHERE url IS NOT NULL
)
SELECT from_url, to_url, count(*) AS steps, count(DISTINCT client_ip) AS visitors
FROM steps WHERE from_url <> to_url GROUP BY from_url, to_url
