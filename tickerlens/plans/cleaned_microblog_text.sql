-- Every stored microblog row with its cleaned text: links, bracketed text on one
-- line, entities, hashtags and mentions removed, other symbols spaced out,
-- cashtags appended, white space collapsed.
SELECT post_id, search_ticker, date,
       trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'http[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '\[[^\]\n]*\]|\([^)\n]*\)', '', 'g'), '&amp;|&lt;|&gt;', '', 'g'), '#[\p{L}\p{N}_]+', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '[^A-Za-z0-9\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}$.]', ' ', 'g') || ' ' || array_to_string(regexp_extract_all(coalesce(content, ''), '\$[A-Za-z]+'), ' '), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS clean
FROM microblog_posts
