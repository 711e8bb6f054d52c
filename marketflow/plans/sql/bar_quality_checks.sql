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
)
SELECT stock_id, date, issues FROM (
  SELECT stock_id, date, concat_ws(',',
    CASE WHEN open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL THEN 'all_null' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN coalesce(high < open, false) OR coalesce(high < close, false)
           OR coalesce(low > open, false) OR coalesce(low > close, false) THEN 'range' END,
    CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false)
           OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) THEN 'nonpositive_price' END,
    CASE WHEN volume IS NULL AND (open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL)
         THEN 'volume_null' END,
    CASE WHEN volume = 0 THEN 'volume_zero' END) AS issues
  FROM cur
) WHERE issues <> ''
