WITH ev AS (
  SELECT DISTINCT phone, station_id, connected, CASE WHEN regexp_full_match(event_time, '\d{14}') THEN try_strptime(event_time, '%Y%m%d%H%M%S') END AS t FROM station_log
  WHERE phone IS NOT NULL AND station_id IS NOT NULL AND connected IN (0, 1)
), ok AS (SELECT * FROM ev WHERE t IS NOT NULL),
nx AS (SELECT *, lead(connected) OVER w AS nc, lead(t) OVER w AS nt FROM ok
       WINDOW w AS (PARTITION BY phone, station_id ORDER BY t, connected DESC)),
stays AS (SELECT station_id, t AS start, nt AS "end" FROM nx WHERE connected = 1 AND nc = 0 AND nt > t),
edges AS (SELECT station_id, start AS t, 1 AS n FROM stays UNION ALL SELECT station_id, "end", -1 FROM stays),
net AS (SELECT station_id, t, sum(n) AS n FROM edges GROUP BY station_id, t),
loads AS (SELECT station_id, t, sum(n) OVER w AS phones, lead(t) OVER w AS until FROM net WINDOW w AS (PARTITION BY station_id ORDER BY t)),
ranked AS (SELECT *, max(phones) OVER (PARTITION BY station_id) AS most FROM loads)
SELECT station_id, CAST(most AS BIGINT) AS peak_phones, min(t) AS peak_start, CAST(sum(epoch(until) - epoch(t)) AS BIGINT) AS peak_seconds
FROM ranked WHERE phones = most GROUP BY station_id, most
