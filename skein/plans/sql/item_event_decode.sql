WITH r AS (SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM messages WHERE topic = 'item_events'),
f AS (SELECT *, CASE WHEN txt IS NOT NULL THEN string_split(txt, chr(9)) END AS f FROM r),
t AS (SELECT *, TRY_CAST(f[4] AS INTEGER) AS et, TRY_CAST(f[10] AS BIGINT) AS iid,
             CASE WHEN regexp_full_match(f[13], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(f[13], '%Y-%m-%d %H:%M:%S') END AS ets FROM f),
o AS (SELECT *, coalesce(len(f) = 13 AND et IS NOT NULL AND iid IS NOT NULL AND ets IS NOT NULL, false) AS ok FROM t)
SELECT partition, "offset", ok,
       CASE WHEN ok THEN et END AS event_type, CASE WHEN ok THEN f[8] END AS "user",
       CASE WHEN ok THEN f[9] END AS item, CASE WHEN ok THEN iid END AS item_id, CASE WHEN ok THEN ets END AS event_ts,
       CASE WHEN ok THEN CAST(floor((epoch_us(timestamp) - epoch_us(ets)) / 1000000) AS BIGINT) END AS delay_s
FROM o
