SELECT nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') AS host, count(request_time) AS n, min(request_time) AS min, max(request_time) AS max,
       avg(request_time) AS mean, sum(request_time) AS sum, sum(request_time * request_time) AS sum_sq,
       var_pop(request_time) AS variance, stddev_pop(request_time) AS std_dev
FROM access_log WHERE nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') IS NOT NULL GROUP BY 1
