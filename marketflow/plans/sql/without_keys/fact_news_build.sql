WITH latest AS (
  SELECT * FROM post_polls WHERE NOT contains(url, '/comments/')
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY polled_at, poll_id, hot_rank) = 1
), syms AS (
  SELECT DISTINCT upper(trim(stock_id)) AS stock_id FROM bar_feed WHERE upper(trim(stock_id)) <> ''
), runs AS (
  SELECT url, unnest(regexp_extract_all(upper(title),
           '(?:^|[^\p{L}\p{Nd}.$]|(?:^|[^\p{L}\p{Nd}.])\$)([\p{L}\p{Nd}.]+)', 1)) AS run
  FROM latest
), cands AS (
  SELECT url, unnest(list_concat([run], list_transform(
           list_filter(range(1, length(run) + 1),
                       lambda k: substr(run, k, 1) = '.' AND (k = length(run) OR NOT regexp_matches(substr(run, k + 1, 1), '^\p{L}$'))),
           lambda k: substr(run, 1, k - 1)))) AS cand
  FROM runs
)
SELECT xx.stock_id, l.title, lower(regexp_extract(l.url, '://([^/?#]*)', 1)) AS source, NULL AS summary,
       CASE WHEN CAST(created_utc AS VARCHAR) NOT IN ('nan', '-nan') AND created_utc < 253402300800
            THEN CAST(make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) AS DATE) END AS published_date, l.url
FROM (SELECT DISTINCT c.url, s.stock_id FROM cands c JOIN syms s ON s.stock_id = c.cand) xx JOIN latest l USING (url)
