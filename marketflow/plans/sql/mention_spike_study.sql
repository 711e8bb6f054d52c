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
), cur AS (
  SELECT * FROM typed WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY seq DESC) = 1
), priced AS (
  SELECT stock_id, date, row_number() OVER s AS n, close / lag(close) OVER s - 1 AS ret
  FROM cur WHERE close > 0 AND CAST(close AS VARCHAR) <> 'inf'
  WINDOW s AS (PARTITION BY stock_id ORDER BY date)
), excess AS (
  SELECT stock_id, date, n, ret - avg(ret) OVER (PARTITION BY date) AS excess FROM priced
), symbols AS (
  SELECT DISTINCT stock_id, regexp_replace(stock_id, '([^\p{L}\p{Nd}])', '\\\1', 'g') AS quoted FROM typed WHERE stock_id <> ''
), latest AS (
  SELECT upper(title) AS title,
         CASE WHEN CAST(created_utc AS VARCHAR) NOT IN ('nan', '-nan') AND created_utc < 253402300800 AND created_utc > -62135596800
              THEN CAST(make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) AS DATE) END AS day
  FROM post_polls
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, hot_rank) = 1
), per_day AS (
  SELECT stock_id, day, count(*) AS n_posts FROM latest JOIN symbols ON regexp_matches(title,
    '(^|[^\p{L}\p{Nd}.$]|(^|[^\p{L}\p{Nd}.])\$)' || quoted || '($|[^\p{L}\p{Nd}.]|\.($|\P{L}))')
  WHERE day IS NOT NULL GROUP BY 1, 2
), spikes AS (
  SELECT stock_id, day FROM per_day d
  WHERE n_posts > 2 + (SELECT coalesce(sum(n_posts), 0) FROM per_day e
                       WHERE e.stock_id = d.stock_id AND e.day BETWEEN d.day - 30 AND d.day - 1) / 10.0
), zero AS (
  SELECT s.stock_id, s.day, min(n) AS n FROM spikes s JOIN excess e ON e.stock_id = s.stock_id AND e.date >= s.day GROUP BY 1, 2
)
SELECT o.k AS bar_offset, count(e.excess) AS n_spikes, avg(e.excess) AS avg_excess
FROM range(-5, 6) o(k) LEFT JOIN zero z ON true LEFT JOIN excess e ON e.stock_id = z.stock_id AND e.n = z.n + o.k
GROUP BY 1
