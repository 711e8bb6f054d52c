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
cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2022-01-01', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), obs AS (SELECT DISTINCT date FROM typed WHERE date IS NOT NULL)
SELECT CAST(count(*) FILTER (WHERE day NOT IN (SELECT date FROM obs)) AS BIGINT) AS missing_days,
       CAST(count(*) AS BIGINT) AS calendar_days FROM cal
