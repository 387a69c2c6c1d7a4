-- Whole-token mentions per distinct post: a token equal to a ticker or
-- '$' + ticker, or to a brand ignoring case; the earliest fetched copy's text.
WITH firsts AS (
  SELECT post_id, arg_min(content, fetched_at) AS content
  FROM microblog_posts GROUP BY post_id
), toks AS (
  SELECT post_id, t.token, t.pos
  FROM firsts,
       LATERAL (SELECT unnest(x) AS token, generate_subscripts(x, 1) AS pos
                FROM (SELECT list_filter(string_split_regex(content, '[^A-Za-z0-9$]+'),
                                         lambda s: s <> '') AS x)) t
), hits AS (
  SELECT k.post_id, w.ticker, k.pos
  FROM toks k JOIN watchlist w
    ON k.token = w.ticker OR k.token = '$' || w.ticker OR lower(k.token) = lower(w.company_name)
)
SELECT post_id, ticker, CAST(count(DISTINCT pos) AS INTEGER) AS count
FROM hits GROUP BY post_id, ticker
