-- The 30 calendar days after each ticker's last clean bar.
WITH valid AS (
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
)
SELECT ticker, CAST(k AS INTEGER) AS step, CAST(last + k * INTERVAL 1 DAY AS DATE) AS date
FROM (SELECT ticker, max(date) AS last FROM processed GROUP BY ticker), range(1, 31) r(k)
