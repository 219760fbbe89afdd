SELECT id, regexp_replace(ask, '[^0-9]', '', 'g') AS digits, regexp_replace(ask, '[0-9]', '*', 'g') AS masked,
       regexp_replace(ask, '[^0-9a-z]', '', 'g') AS digits_lower,
       regexp_replace(regexp_replace(ask, '^[ \t\r\n\x{3000}]+|[ \t\r\n\x{3000}]+$', '', 'g'), '[ \t\r\n\x{3000}]+', ' ', 'g') AS squeezed
FROM faq
