-- Collected posts per ticker and calendar day of 2023-2024, zero days included.
WITH collected AS (
  SELECT search_ticker AS ticker, search_day AS day
  FROM microblog_posts
  WHERE lang = 'en'
    AND CAST(try_strptime(split_part(date, 'T', 1), '%Y-%m-%d') AS DATE) = search_day
  GROUP BY search_ticker, search_day, content, date
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), tickers AS (SELECT DISTINCT ticker FROM collected),
counts AS (SELECT ticker, day, count(*) AS posts FROM collected GROUP BY ticker, day)
SELECT t.ticker, d.day, CAST(coalesce(c.posts, 0) AS BIGINT) AS posts
FROM tickers t CROSS JOIN days d
LEFT JOIN counts c ON c.ticker = t.ticker AND c.day = d.day
