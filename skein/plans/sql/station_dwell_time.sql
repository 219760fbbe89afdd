WITH ev AS (
  SELECT DISTINCT phone, station_id, connected, CASE WHEN regexp_full_match(event_time, '\d{14}') THEN try_strptime(event_time, '%Y%m%d%H%M%S') END AS t FROM station_log
  WHERE phone IS NOT NULL AND station_id IS NOT NULL AND connected IN (0, 1)
), ok AS (SELECT * FROM ev WHERE t IS NOT NULL),
nx AS (SELECT *, lead(connected) OVER w AS nc, lead(t) OVER w AS nt FROM ok
       WINDOW w AS (PARTITION BY phone, station_id ORDER BY t, connected DESC)),
stays AS (SELECT phone, station_id, t AS start, nt AS "end" FROM nx WHERE connected = 1 AND nc = 0)
SELECT phone, station_id, CAST(sum(epoch("end") - epoch(start)) AS BIGINT) AS dwell_seconds, count(*) AS stays
FROM stays GROUP BY phone, station_id
