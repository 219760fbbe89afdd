SELECT host, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(bytes) > 0 AND stddev_pop(request_time) > 0
            THEN covar_pop(bytes, request_time) / (stddev_pop(bytes) * stddev_pop(request_time)) END AS pearson
FROM (SELECT nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') AS host, bytes, request_time FROM access_log
      WHERE bytes IS NOT NULL AND request_time IS NOT NULL)
WHERE host IS NOT NULL GROUP BY host
