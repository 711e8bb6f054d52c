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
),
cur AS (
  SELECT stock_id, date, open, high, low, close, volume, adj_close
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, date ORDER BY seq DESC) AS rn
        FROM typed WHERE date IS NOT NULL)
  WHERE rn = 1
),
ret AS (
  SELECT stock_id, date, close,
         lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS prev_close
  FROM cur
), rets AS (
  SELECT stock_id, date, close,
         CASE WHEN close IS NOT NULL AND prev_close IS NOT NULL AND close <> 0 AND prev_close <> 0
              THEN close / prev_close - 1 END AS daily_return
  FROM ret
)
SELECT stock_id, date, close, daily_return FROM rets
