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
mkt AS (SELECT DISTINCT date FROM cur), span AS (SELECT stock_id, min(date) AS lo, max(date) AS hi FROM cur GROUP BY 1)
SELECT stock_id, date, coalesce(own, carry) AS close, own IS NULL AND carry IS NOT NULL AS filled FROM (
  SELECT s.stock_id, m.date, c.close AS own,
         last_value(c.close IGNORE NULLS) OVER (PARTITION BY s.stock_id ORDER BY m.date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
  FROM span s JOIN mkt m ON m.date BETWEEN s.lo AND s.hi
  LEFT JOIN cur c ON c.stock_id = s.stock_id AND c.date = m.date)
