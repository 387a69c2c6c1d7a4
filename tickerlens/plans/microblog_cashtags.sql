-- Cashtags of every stored microblog row, in order, with case and repeats.
SELECT post_id, search_ticker, date,
       regexp_extract_all(content, '\$[A-Za-z]+') AS cashtags,
       CAST(len(regexp_extract_all(content, '\$[A-Za-z]+')) AS INTEGER) AS n
FROM microblog_posts
