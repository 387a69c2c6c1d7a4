-- Per ticker, the training minimum and maximum of each model feature.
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
), toks AS (
  SELECT source, post_id, ticker, content, tok, i,
         regexp_matches(content, '[a-z]') AS hl
  FROM (SELECT source, post_id, ticker, content,
               unnest(t) AS tok, generate_subscripts(t, 1) AS i
        FROM (SELECT *, list_filter(regexp_split_to_array(content, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                                    lambda x: x <> '') AS t FROM corpus))
), looked AS (
  SELECT k.*, coalesce(l.kind, '') AS kind, coalesce(l.valence, 0.0) AS valence
  FROM toks k LEFT JOIN lexicon l ON lower(k.tok) = lower(l.token)
), near AS (
  SELECT *,
    coalesce(lag(kind, 1) OVER w, '') AS k1, lag(valence, 1) OVER w AS v1,
    coalesce(lag(kind, 2) OVER w, '') AS k2, lag(valence, 2) OVER w AS v2,
    coalesce(lag(kind, 3) OVER w, '') AS k3, lag(valence, 3) OVER w AS v3,
    min(CASE WHEN lower(tok) = 'but' THEN i END) OVER (PARTITION BY source, post_id, ticker) AS b,
    CASE WHEN kind = 'valence' AND hl AND length(tok) >= 2 AND tok = upper(tok) AND tok <> lower(tok)
         THEN CASE WHEN valence > 0 THEN valence + 0.733 ELSE valence - 0.733 END
         WHEN kind = 'valence' THEN valence ELSE 0.0 END AS v
  FROM looked
  WINDOW w AS (PARTITION BY source, post_id, ticker ORDER BY i)
), token_scores AS (
  SELECT source, post_id, ticker,
    CASE WHEN kind <> 'valence' THEN 0.0
         ELSE (v + (CASE WHEN k1 = 'booster' THEN v1 * 1.0 ELSE 0.0 END
                    + CASE WHEN k2 = 'booster' THEN v2 * 0.95 ELSE 0.0 END
                    + CASE WHEN k3 = 'booster' THEN v3 * 0.9 ELSE 0.0 END) * sign(v))
              * CASE WHEN k1 = 'negator' THEN v1 ELSE 1.0 END
              * CASE WHEN k2 = 'negator' THEN v2 ELSE 1.0 END
              * CASE WHEN k3 = 'negator' THEN v3 ELSE 1.0 END
    END * CASE WHEN b IS NULL THEN 1.0 WHEN i < b THEN 0.5 WHEN i > b THEN 1.5 ELSE 1.0 END AS s
  FROM near
), sums AS (
  SELECT source, post_id, ticker, sum(s) AS total,
         sum(CASE WHEN s > 0 THEN s + 1 ELSE 0.0 END) AS p,
         sum(CASE WHEN s < 0 THEN 1 - s ELSE 0.0 END) AS n,
         CAST(count(*) FILTER (WHERE s = 0) AS DOUBLE) AS z
  FROM token_scores GROUP BY source, post_id, ticker
), scored AS (
  SELECT c.source, c.post_id, c.ticker, c.date,
    round_even(coalesce(s.total, 0.0) / sqrt(coalesce(s.total, 0.0) ^ 2 + 15), 4) AS compound,
    CASE WHEN s.p + s.n + s.z > 0 THEN round_even(s.p / (s.p + s.n + s.z), 3) ELSE 0.0 END AS positive,
    CASE WHEN s.p + s.n + s.z > 0 THEN round_even(s.n / (s.p + s.n + s.z), 3) ELSE 0.0 END AS negative,
    CASE WHEN s.p + s.n + s.z > 0 THEN round_even(s.z / (s.p + s.n + s.z), 3) ELSE 0.0 END AS neutral
  FROM corpus c LEFT JOIN sums s USING (source, post_id, ticker)
), labelled AS (
  SELECT *, CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
                 ELSE 'neutral' END AS polarity
  FROM scored
), valid AS (
  SELECT ticker, company_name, scraped_at,
    CAST(coalesce(try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d')) AS DATE) AS date,
    CAST(trim(replace(open, ',', '')) AS DOUBLE) AS open,
    CAST(trim(replace(high, ',', '')) AS DOUBLE) AS high,
    CAST(trim(replace(low, ',', '')) AS DOUBLE) AS low,
    CAST(trim(replace(close, ',', '')) AS DOUBLE) AS close,
    CAST(trim(replace(adj_close, ',', '')) AS DOUBLE) AS adj_close,
    CAST(CAST(trim(replace(volume, ',', '')) AS DECIMAL(38, 6)) AS BIGINT) AS volume
  FROM price_bars_raw
  WHERE coalesce(try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d')) IS NOT NULL
    AND regexp_full_match(trim(replace(open, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(replace(high, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(replace(low, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(replace(close, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(replace(adj_close, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(replace(volume, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND ticker IS NOT NULL AND trim(ticker) <> ''
    AND company_name IS NOT NULL AND trim(company_name) <> ''
), newest_bar AS (
  SELECT ticker, date,
         max(struct_pack(s := scraped_at, c := close, a := adj_close, o := open, h := high,
                         l := low, v := volume, n := company_name)) AS b
  FROM valid GROUP BY ticker, date
), bars AS (
  SELECT ticker, date, b.n AS company_name, b.o AS open, b.h AS high, b.l AS low,
         b.c AS close, b.a AS adj_close, b.v AS volume
  FROM newest_bar
), windowed AS (
  SELECT *,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
    stddev_samp(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20,
    lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev,
    list(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hist
  FROM bars
), processed AS (
  SELECT ticker, date, company_name, open, high, low, close, adj_close, volume, ma7, ma20,
  list_reduce(hist, lambda e, x: e * (1 - 2.0::DOUBLE / 13) + x * (2.0::DOUBLE / 13))
    - list_reduce(hist, lambda e, x: e * (1 - 2.0::DOUBLE / 27) + x * (2.0::DOUBLE / 27)) AS macd,
  sd20, ma20 + 2 * sd20 AS upper_band, ma20 - 2 * sd20 AS lower_band,
  list_reduce(hist, lambda e, x: e * (1 - 2.0::DOUBLE / 21) + x * (2.0::DOUBLE / 21)) AS ema,
  CASE WHEN prev > 0 AND close > 0 THEN ln(close / prev) END AS log_momentum
FROM windowed
), daily AS (
  SELECT ticker, date, avg(compound) AS sentiment FROM labelled GROUP BY ticker, date
), joined AS (
  SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.adj_close, p.volume, p.ma7, p.ma20,
         p.macd, p.sd20, p.upper_band, p.lower_band, p.ema, p.log_momentum,
         last_value(d.sentiment IGNORE NULLS) OVER (
           PARTITION BY p.ticker ORDER BY p.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sentiment
  FROM processed p LEFT JOIN daily d ON d.ticker = p.ticker AND d.date = p.date
), model AS (
  SELECT * FROM joined
  WHERE sd20 IS NOT NULL AND log_momentum IS NOT NULL AND sentiment IS NOT NULL
    AND ma7 IS NOT NULL AND ema IS NOT NULL AND macd IS NOT NULL
), split AS (
  SELECT *, CASE WHEN year(date) = 2023 THEN 'train' ELSE 'test' END AS part
  FROM model WHERE year(date) IN (2023, 2024)
)
SELECT ticker, feature, CAST(idx AS INTEGER) AS idx, min, max FROM (
SELECT ticker, 'open' AS feature, 0 AS idx, min(CAST(open AS DOUBLE)) AS min, max(CAST(open AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'high' AS feature, 1 AS idx, min(CAST(high AS DOUBLE)) AS min, max(CAST(high AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'low' AS feature, 2 AS idx, min(CAST(low AS DOUBLE)) AS min, max(CAST(low AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'close' AS feature, 3 AS idx, min(CAST(close AS DOUBLE)) AS min, max(CAST(close AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'adj_close' AS feature, 4 AS idx, min(CAST(adj_close AS DOUBLE)) AS min, max(CAST(adj_close AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'volume' AS feature, 5 AS idx, min(CAST(volume AS DOUBLE)) AS min, max(CAST(volume AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'ma7' AS feature, 6 AS idx, min(CAST(ma7 AS DOUBLE)) AS min, max(CAST(ma7 AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'ma20' AS feature, 7 AS idx, min(CAST(ma20 AS DOUBLE)) AS min, max(CAST(ma20 AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'macd' AS feature, 8 AS idx, min(CAST(macd AS DOUBLE)) AS min, max(CAST(macd AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'sd20' AS feature, 9 AS idx, min(CAST(sd20 AS DOUBLE)) AS min, max(CAST(sd20 AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'upper_band' AS feature, 10 AS idx, min(CAST(upper_band AS DOUBLE)) AS min, max(CAST(upper_band AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'lower_band' AS feature, 11 AS idx, min(CAST(lower_band AS DOUBLE)) AS min, max(CAST(lower_band AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'ema' AS feature, 12 AS idx, min(CAST(ema AS DOUBLE)) AS min, max(CAST(ema AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'log_momentum' AS feature, 13 AS idx, min(CAST(log_momentum AS DOUBLE)) AS min, max(CAST(log_momentum AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
UNION ALL
SELECT ticker, 'sentiment' AS feature, 14 AS idx, min(CAST(sentiment AS DOUBLE)) AS min, max(CAST(sentiment AS DOUBLE)) AS max FROM split WHERE part = 'train' GROUP BY ticker
)
