WITH good_intraday AS (
  SELECT payload_id, requested_at, upper(trim(symbol)) AS symbol, payload
  FROM vendor_payloads
  WHERE series = 'intraday' AND coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$."Time Series (5min)"') = 'OBJECT'
), e_intraday AS (
  SELECT payload_id, requested_at, symbol, k,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (5min)"."' || k || '"."1. open"')) AS DOUBLE) AS open,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (5min)"."' || k || '"."2. high"')) AS DOUBLE) AS high,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (5min)"."' || k || '"."3. low"')) AS DOUBLE) AS low,
         TRY_CAST(trim(json_extract_string(payload, '$."Time Series (5min)"."' || k || '"."4. close"')) AS DOUBLE) AS close,
         TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(payload, '$."Time Series (5min)"."' || k || '"."5. volume"')) AS DOUBLE)) AS BIGINT) AS volume
  FROM (SELECT *, unnest(json_keys(payload, '$."Time Series (5min)"')) AS k FROM good_intraday)
  WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
vi AS (
  SELECT symbol, try_strptime(k, '%Y-%m-%d %H:%M:%S') AS bar_ts, open, high, low, close, volume, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, k ORDER BY requested_at DESC, payload_id DESC) AS r FROM e_intraday)
  WHERE r = 1 AND try_strptime(k, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT symbol, CAST(bar_ts AS DATE) AS day,
       arg_min(open, bar_ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_ts) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS n_bars
FROM vi GROUP BY 1, 2
