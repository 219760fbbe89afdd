SELECT id, update_time, row_number() OVER (ORDER BY update_time ASC NULLS FIRST, id) AS asc_position,
       row_number() OVER (ORDER BY update_time DESC NULLS LAST, id DESC) AS desc_position FROM faq
