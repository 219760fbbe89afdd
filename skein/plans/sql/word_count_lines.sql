SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(try(decode(value)), '[ \t\r\n\f]+')) AS word FROM messages WHERE topic = 'text_lines'
) WHERE word <> '' GROUP BY word
