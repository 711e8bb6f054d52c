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
good_daily AS (
  SELECT payload_id, requested_at, upper(trim(symbol)) AS symbol, payload
  FROM vendor_payloads
  WHERE series = 'daily' AND coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$."Time Series (Daily)"') = 'OBJECT'
), e_daily AS (
  SELECT payload_id, requested_at, symbol, k,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."1. open"')) AS DOUBLE) AS open,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."2. high"')) AS DOUBLE) AS high,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."3. low"')) AS DOUBLE) AS low,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."4. close"')) AS DOUBLE) AS close,
         TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."5. volume"')) AS DOUBLE)) AS BIGINT) AS volume
  FROM (SELECT *, unnest(json_keys(payload, '$."Time Series (Daily)"')) AS k FROM good_daily)
  WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT 'feed' AS source, stock_id, date, open, high, low, close, volume FROM cur
UNION ALL
SELECT 'vendor', symbol, TRY_CAST(k AS DATE), open, high, low, close, volume FROM e_daily WHERE TRY_CAST(k AS DATE) IS NOT NULL
