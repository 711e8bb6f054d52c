WITH cur AS (
  SELECT upper(trim(stock_id)) AS stock_id, TRY_CAST(substr(date, 1, 10) AS DATE) AS date, close
  FROM bar_feed
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(stock_id)), TRY_CAST(substr(date, 1, 10) AS DATE) ORDER BY seq DESC) = 1
), closes AS (
  SELECT * FROM cur WHERE CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')
), msgs AS (
  SELECT partition, "offset", TRY_CAST(decode(value) AS JSON) AS j
  FROM post_messages WHERE topic = 'price-stream' AND coalesce(json_valid(TRY(decode(value))), false)
), ticks AS (
  SELECT partition, "offset", upper(trim(j->>'$.symbol')) AS symbol, try_strptime(j->>'$.ts', '%Y-%m-%d %H:%M:%S') AS tick_ts, CAST(j->>'$.price' AS DOUBLE) AS price
  FROM msgs
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.symbol') = 'VARCHAR' AND trim(j->>'$.symbol') <> ''
    AND regexp_full_match(j->>'$.price', '[0-9]+([.][0-9]+)?') AND regexp_full_match(j->>'$.ts', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), joined AS (
  SELECT t.*, c.date AS last_date, c.close AS last_close
  FROM ticks t ASOF LEFT JOIN closes c ON t.symbol = c.stock_id AND CAST(t.tick_ts AS DATE) > c.date
  WHERE tick_ts IS NOT NULL AND price > 0
)
SELECT *, CASE WHEN last_close <> 0 THEN price / last_close - 1 END AS change FROM joined
