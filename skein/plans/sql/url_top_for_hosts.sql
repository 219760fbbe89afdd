WITH h AS (
  SELECT nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@\s]+)', 1), '') AS host, url, count(*) AS hits
  FROM access_log WHERE url IS NOT NULL GROUP BY url
), r AS (
  SELECT host, url, hits, row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rank
  FROM h WHERE host IN ('www.example.com', 'shop.example.com', 'bbs.example.net')
)
SELECT host, url, hits, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
