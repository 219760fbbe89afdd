SELECT id, sha1(concat_ws('&', 'answer=' || answer, 'ask=' || ask, 'ask_type=' || ask_type,
       'classify_name=' || classify_name, 'id=' || CAST(id AS VARCHAR), 'match_mode=' || match_mode, 'state=' || state)) AS signature
FROM faq
