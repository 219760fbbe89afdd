SELECT id, date_trunc('day', update_time) AS day_start, date_trunc('day', update_time) + INTERVAL 1 DAY AS next_day,
       update_time + INTERVAL 30 DAY AS plus_30_days, update_time - INTERVAL 3 MONTH AS minus_3_months
FROM faq WHERE update_time IS NOT NULL
