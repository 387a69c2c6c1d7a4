-- Mention records and distinct submissions per searched community.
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
  SELECT submission_id, x.s AS subreddit, lower(x.t || ' ' || coalesce(x.b, '')) AS low
  FROM latest
), mentions AS (
  SELECT d.submission_id, d.subreddit
  FROM docs d
  JOIN watchlist w ON contains(d.low, lower(w.ticker)) OR contains(d.low, lower(w.company_name))
)
SELECT c.community AS subreddit,
       CAST(count(m.submission_id) AS BIGINT) AS mentions,
       CAST(count(DISTINCT m.submission_id) AS BIGINT) AS submissions
FROM communities c
LEFT JOIN mentions m ON m.subreddit = c.community
WHERE c.searched
GROUP BY c.community
