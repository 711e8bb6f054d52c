WITH typed AS (
  SELECT seq,
         upper(trim(stock_id)) AS stock_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date,
         CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         CAST(trunc(CASE WHEN CAST(volume AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE volume END) AS BIGINT) AS volume,
         CASE WHEN CAST(adj_close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE adj_close END AS adj_close,
         source,
         landed_at
  FROM bar_feed
), prices AS (
  SELECT * FROM typed
  WHERE date IS NOT NULL AND stock_id <> '' AND landed_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY seq DESC) = 1
), dim AS (
  SELECT trim(symbol) AS symbol, company_name, sector FROM ticker_updates
  WHERE updated_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY trim(symbol) ORDER BY seq DESC) = 1
)
SELECT stock_id, date, open, high, low, close, volume, company_name, sector
FROM prices LEFT JOIN dim ON symbol = stock_id
