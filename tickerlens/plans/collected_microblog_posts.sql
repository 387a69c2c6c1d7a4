-- Microblog search results on their language and searched day, one row per
-- (ticker, day, content, date text): the earliest fetch, then the smallest id.
SELECT search_ticker AS ticker,
       search_day AS day,
       min(struct_pack(f := fetched_at, p := post_id)).p AS post_id,
       CAST(date AS TIMESTAMPTZ) AS ts,
       content,
       min(struct_pack(f := fetched_at, p := post_id)).f AS fetched_at
FROM microblog_posts
WHERE lang = 'en'
  AND CAST(try_strptime(split_part(date, 'T', 1), '%Y-%m-%d') AS DATE) = search_day
GROUP BY search_ticker, search_day, content, date
