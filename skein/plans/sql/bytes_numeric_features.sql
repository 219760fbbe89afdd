SELECT bytes, log2(bytes) AS log2, log10(bytes) AS log10, sqrt(bytes) AS sqrt,
       round_even(bytes / 1024.0, 2) AS kb, CAST(bytes % 7 AS BIGINT) AS mod7,
       CASE WHEN bytes <= 4611686018427387903 THEN bytes * 2 END AS doubled
FROM access_log WHERE bytes > 0
