WITH cur AS (
  SELECT upper(trim(stock_id)) AS stock_id, TRY_CAST(substr(date, 1, 10) AS DATE) AS date, close
  FROM bar_feed
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(stock_id)), TRY_CAST(substr(date, 1, 10) AS DATE) ORDER BY seq DESC) = 1
), returns AS (
  SELECT stock_id, date, close / lag(close) OVER (PARTITION BY stock_id ORDER BY date) - 1 AS moved
  FROM cur WHERE CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf') AND close > 0
), placed AS (
  SELECT date, moved,
         (SELECT arg_max({'sector': sector}, seq) FROM ticker_updates u
          WHERE trim(u.symbol) = r.stock_id AND CAST(timezone('UTC', u.updated_at::TIMESTAMPTZ) AS DATE) <= r.date).sector AS sector
  FROM returns r WHERE moved IS NOT NULL
), days AS (
  SELECT date, sector, count(*) AS n_symbols, avg(moved) AS avg_return FROM placed GROUP BY ALL
)
SELECT *, product(1 + avg_return) OVER (PARTITION BY sector ORDER BY date ROWS UNBOUNDED PRECEDING) AS index_level FROM days
