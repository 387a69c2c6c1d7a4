-- Forum submissions of searched communities created from 2023-01-01 00:00 to
-- 2024-12-31 00:00 UTC, newest fetch per submission, one row per watchlist
-- ticker whose symbol or brand occurs in title + ' ' + body, ignoring case.
WITH kept AS (
  SELECT f.*
  FROM forum_submissions f
  JOIN communities c ON c.community = f.subreddit AND c.searched
  WHERE f.created_utc BETWEEN epoch(TIMESTAMP '2023-01-01') AND epoch(TIMESTAMP '2024-12-31')
), latest AS (
  SELECT submission_id,
         max(struct_pack(f := fetched_at, l := coalesce(length(selftext), -1), s := subreddit,
                         c := created_utc, t := title, b := selftext)) AS x
  FROM kept GROUP BY submission_id
), docs AS (
  SELECT submission_id, x.s AS subreddit, x.c AS created_utc, x.t AS title, x.b AS selftext,
         lower(x.t || ' ' || coalesce(x.b, '')) AS low
  FROM latest
)
SELECT d.submission_id, w.ticker, w.company_name,
       CAST(make_timestamp(CAST(floor(d.created_utc) * 1000000 AS BIGINT)) AS DATE) AS date,
       strftime(make_timestamp(CAST(floor(d.created_utc) * 1000000 AS BIGINT)), '%H:%M:%S') AS time,
       d.subreddit, d.title, d.selftext AS text
FROM docs d
JOIN watchlist w ON contains(d.low, lower(w.ticker)) OR contains(d.low, lower(w.company_name))
