WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, hot_rank ASC) AS r
                 FROM post_polls) WHERE r = 1
), syms AS (
  SELECT DISTINCT upper(trim(stock_id)) AS stock_id FROM bar_feed WHERE upper(trim(stock_id)) <> ''
), runs AS (
  SELECT id, unnest(regexp_extract_all(upper(title),
           '(?:^|[^\p{L}\p{Nd}.$]|(?:^|[^\p{L}\p{Nd}.])\$)([\p{L}\p{Nd}.]+)', 1)) AS run
  FROM latest
), cands AS (
  SELECT id, unnest(list_concat([run], list_transform(
           list_filter(range(1, length(run) + 1),
                       lambda k: substr(run, k, 1) = '.' AND (k = length(run) OR NOT regexp_matches(substr(run, k + 1, 1), '^\p{L}$'))),
           lambda k: substr(run, 1, k - 1)))) AS cand
  FROM runs
), post_mentions AS (
  SELECT c.id, c.cand AS stock_id, count(*) AS mentions
  FROM cands c JOIN syms s ON s.stock_id = c.cand GROUP BY 1, 2
),
mdays AS (
  SELECT m.stock_id, CAST(CASE WHEN NOT (CAST(created_utc AS VARCHAR) IN ('nan', '-nan')) AND created_utc < 253402300800 AND created_utc > -62135596800
            THEN make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) END AS DATE) AS day, m.mentions
  FROM post_mentions m JOIN latest l USING (id)
  WHERE CASE WHEN NOT (CAST(created_utc AS VARCHAR) IN ('nan', '-nan')) AND created_utc < 253402300800 AND created_utc > -62135596800
            THEN make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) END IS NOT NULL
),
typed AS (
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
SELECT d.stock_id, d.day, d.n_posts, nb.date AS next_date, nb.daily_return AS next_return
FROM (SELECT stock_id, day, count(*) AS n_posts FROM mdays GROUP BY 1, 2) d
LEFT JOIN LATERAL (SELECT date, daily_return FROM rets r WHERE r.stock_id = d.stock_id AND r.date > d.day
                   ORDER BY date LIMIT 1) nb ON true
