WITH req AS (
  SELECT download_id, s, row_number() OVER (PARTITION BY download_id ORDER BY first_i) - 1 AS pos FROM (
    SELECT download_id, s, min(i) AS first_i FROM (
      SELECT download_id, trim(unnest(string_split(requested, ','))) AS s,
             generate_subscripts(string_split(requested, ','), 1) AS i
      FROM (SELECT DISTINCT download_id, requested FROM bar_panels))
    WHERE s <> '' GROUP BY 1, 2)
), cols AS (
  SELECT download_id, date, lower(split_part(col, '__', 1)) AS field, split_part(col, '__', 2) AS k,
         CASE WHEN CAST(val AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE val END AS val
  FROM (SELECT * EXCLUDE (downloaded_at, requested) FROM bar_panels)
       UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS('__')))
), wide AS (
  SELECT download_id, date, k,
         count(*) FILTER (WHERE field IN ('open', 'high', 'low', 'close', 'volume')) AS n_fields,
         bool_or(field = 'open') AS has_open, bool_or(field = 'high') AS has_high, bool_or(field = 'low') AS has_low,
         bool_or(field = 'close') AS has_close, bool_or(field = 'volume') AS has_volume,
         max(val) FILTER (WHERE field = 'open') AS open, max(val) FILTER (WHERE field = 'high') AS high,
         max(val) FILTER (WHERE field = 'low') AS low, max(val) FILTER (WHERE field = 'close') AS close,
         max(val) FILTER (WHERE field = 'volume') AS volume
  FROM cols GROUP BY 1, 2, 3
), dates AS (SELECT DISTINCT download_id, date FROM bar_panels), refreshed AS (
  SELECT r.s AS stock_id, d.date, w.open, w.high, w.low, w.close, CAST(trunc(w.volume) AS BIGINT) AS volume
  FROM dates d JOIN req r USING (download_id)
  JOIN wide w ON w.download_id = d.download_id AND w.date = d.date AND w.k = lower(replace(r.s, '.', '_'))
  WHERE w.has_open AND w.has_high AND w.has_low AND w.has_close AND w.has_volume
    AND d.download_id = (SELECT download_id FROM bar_panels ORDER BY downloaded_at DESC, download_id DESC LIMIT 1)
), typed AS (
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
), all_prices AS (
  SELECT seq, stock_id, date, open, high, low, close, volume FROM typed WHERE date IS NOT NULL AND stock_id <> ''
  UNION ALL SELECT -1, stock_id, date, open, high, low, close, volume FROM refreshed
), prices AS (
  SELECT * FROM all_prices QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY seq DESC) = 1
), dim AS (
  SELECT trim(symbol) AS symbol, company_name, sector FROM ticker_updates
  QUALIFY row_number() OVER (PARTITION BY trim(symbol) ORDER BY seq DESC) = 1
)
SELECT stock_id, date, open, high, low, close, volume, company_name, sector
FROM prices LEFT JOIN dim ON symbol = stock_id
