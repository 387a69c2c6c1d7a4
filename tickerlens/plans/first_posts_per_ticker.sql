-- The first 1000 collected posts per ticker: earliest days, newest within a day.
WITH collected AS (
  SELECT search_ticker AS ticker, search_day AS day,
         min(struct_pack(f := fetched_at, p := post_id)).p AS post_id,
         CAST(date AS TIMESTAMPTZ) AS ts, content
  FROM microblog_posts
  WHERE lang = 'en'
    AND CAST(try_strptime(split_part(date, 'T', 1), '%Y-%m-%d') AS DATE) = search_day
  GROUP BY search_ticker, search_day, content, date
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker
                                    ORDER BY day ASC, ts DESC, post_id ASC, content ASC) AS INTEGER) AS pos
  FROM collected
)
SELECT ticker, pos, day, post_id, ts, content FROM ranked WHERE pos <= 1000
