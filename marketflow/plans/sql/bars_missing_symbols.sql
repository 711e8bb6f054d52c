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
), dates AS (SELECT DISTINCT download_id, date FROM bar_panels)
SELECT d.download_id, d.date, r.s AS symbol,
       CASE WHEN w.k IS NULL THEN 'Open,High,Low,Close,Volume'
            ELSE concat_ws(',', CASE WHEN NOT w.has_open THEN 'Open' END, CASE WHEN NOT w.has_high THEN 'High' END,
                           CASE WHEN NOT w.has_low THEN 'Low' END, CASE WHEN NOT w.has_close THEN 'Close' END,
                           CASE WHEN NOT w.has_volume THEN 'Volume' END) END AS missing
FROM dates d JOIN req r USING (download_id)
LEFT JOIN wide w ON w.download_id = d.download_id AND w.date = d.date AND w.k = lower(replace(r.s, '.', '_'))
WHERE NOT coalesce(w.has_open AND w.has_high AND w.has_low AND w.has_close AND w.has_volume, false)
