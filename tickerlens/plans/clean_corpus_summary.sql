-- Total posts, posts per source and the date range of the clean corpus.
WITH kept AS (
  SELECT f.*
  FROM forum_submissions f
  JOIN communities c ON c.community = f.subreddit AND c.searched
  WHERE f.created_utc BETWEEN epoch(TIMESTAMP '2023-01-01') AND epoch(TIMESTAMP '2024-12-31')
), latest AS (
  SELECT submission_id,
         max(struct_pack(f := fetched_at, l := coalesce(length(selftext), -1), c := created_utc,
                         t := title, b := selftext)) AS x
  FROM kept GROUP BY submission_id
), forum AS (
  SELECT d.submission_id, w.ticker,
         CAST(make_timestamp(CAST(floor(d.x.c) * 1000000 AS BIGINT)) AS DATE) AS date,
         d.x.t AS title, d.x.b AS text
  FROM latest d
  JOIN watchlist w
    ON contains(lower(d.x.t || ' ' || coalesce(d.x.b, '')), lower(w.ticker))
    OR contains(lower(d.x.t || ' ' || coalesce(d.x.b, '')), lower(w.company_name))
), micro AS (
  SELECT search_ticker AS ticker, search_day AS day,
         min(struct_pack(f := fetched_at, p := post_id)).p AS post_id, content
  FROM microblog_posts
  WHERE lang = 'en'
    AND CAST(try_strptime(split_part(date, 'T', 1), '%Y-%m-%d') AS DATE) = search_day
  GROUP BY search_ticker, search_day, content, date
), unioned AS (
  SELECT 'reddit' AS source, submission_id AS post_id, ticker, date,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(coalesce(title, '') || ' [TITLE_END] ' || coalesce(text, ''), ''), 'http[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '\[[^\]\n]*\]|\([^)\n]*\)', '', 'g'), '&amp;|&lt;|&gt;', '', 'g'), '#[\p{L}\p{N}_]+', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '[^A-Za-z0-9\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}$.]', ' ', 'g') || ' ' || array_to_string(regexp_extract_all(coalesce(coalesce(title, '') || ' [TITLE_END] ' || coalesce(text, ''), ''), '\$[A-Za-z]+'), ' '), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS content
  FROM forum
  UNION ALL
  SELECT 'twitter' AS source, CAST(post_id AS VARCHAR) AS post_id, ticker, day AS date,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'http[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '\[[^\]\n]*\]|\([^)\n]*\)', '', 'g'), '&amp;|&lt;|&gt;', '', 'g'), '#[\p{L}\p{N}_]+', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '[^A-Za-z0-9\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}$.]', ' ', 'g') || ' ' || array_to_string(regexp_extract_all(coalesce(content, ''), '\$[A-Za-z]+'), ' '), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS content
  FROM micro
), filtered AS (
  SELECT * FROM unioned
  WHERE len(regexp_extract_all(content, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) >= 3
), corpus AS (
  SELECT source, post_id, ticker,
         min(struct_pack(d := date, c := content)).d AS date,
         min(struct_pack(d := date, c := content)).c AS content
  FROM filtered GROUP BY source, post_id, ticker
)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE source = 'reddit') AS BIGINT) AS reddit,
       CAST(count(*) FILTER (WHERE source = 'twitter') AS BIGINT) AS twitter,
       min(date) AS first_date, max(date) AS last_date
FROM corpus
