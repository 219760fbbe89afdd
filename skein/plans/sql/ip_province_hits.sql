WITH a AS (
  SELECT CASE WHEN regexp_full_match(client_ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
    AND greatest(CAST(split_part(client_ip, '.', 1) AS BIGINT), CAST(split_part(client_ip, '.', 2) AS BIGINT),
                 CAST(split_part(client_ip, '.', 3) AS BIGINT), CAST(split_part(client_ip, '.', 4) AS BIGINT)) <= 255
    THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ipn
  FROM access_log
)
SELECT current_date AS access_date, r.province, count(*) AS hits
FROM a LEFT JOIN ip_ranges r ON a.ipn BETWEEN r.lo AND r.hi
GROUP BY r.province
