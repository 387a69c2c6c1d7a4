-- Raw price rows failing validation, with the first failing column and reason.
WITH cells AS (
  SELECT *,
    coalesce(try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d')) IS NOT NULL AS ok_date,
    regexp_full_match(trim(replace(open, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_open,
    regexp_full_match(trim(replace(high, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_high,
    regexp_full_match(trim(replace(low, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_low,
    regexp_full_match(trim(replace(close, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_close,
    regexp_full_match(trim(replace(adj_close, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_adj,
    regexp_full_match(trim(replace(volume, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_volume
  FROM price_bars_raw
), judged AS (
  SELECT ticker, date, scraped_at,
    CASE WHEN date IS NULL OR NOT ok_date THEN 'date'
         WHEN open IS NULL OR NOT ok_open THEN 'open'
         WHEN high IS NULL OR NOT ok_high THEN 'high'
         WHEN low IS NULL OR NOT ok_low THEN 'low'
         WHEN close IS NULL OR NOT ok_close THEN 'close'
         WHEN adj_close IS NULL OR NOT ok_adj THEN 'adj_close'
         WHEN volume IS NULL OR NOT ok_volume THEN 'volume'
         WHEN ticker IS NULL OR trim(ticker) = '' THEN 'ticker'
         WHEN company_name IS NULL OR trim(company_name) = '' THEN 'company_name'
    END AS "column",
    open, high, low, close, adj_close, volume, company_name
  FROM cells
)
SELECT ticker, date, scraped_at, "column",
  CASE WHEN "column" = 'date' AND date IS NULL THEN 'null'
       WHEN "column" = 'open' AND open IS NULL THEN 'null'
       WHEN "column" = 'open' AND contains(lower(open), 'dividend') THEN 'dividend'
       WHEN "column" = 'open' AND contains(lower(open), 'split') THEN 'split'
       WHEN "column" = 'high' AND high IS NULL THEN 'null'
       WHEN "column" = 'low' AND low IS NULL THEN 'null'
       WHEN "column" = 'close' AND close IS NULL THEN 'null'
       WHEN "column" = 'adj_close' AND adj_close IS NULL THEN 'null'
       WHEN "column" = 'volume' AND volume IS NULL THEN 'null'
       WHEN "column" = 'ticker' AND ticker IS NULL THEN 'null'
       WHEN "column" = 'company_name' AND company_name IS NULL THEN 'null'
       ELSE 'unparsable' END AS reason
FROM judged
WHERE "column" IS NOT NULL
