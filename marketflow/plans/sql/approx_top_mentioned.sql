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
)
SELECT c.month, c.stock_id, c.est_posts FROM (
  SELECT strftime(timezone('UTC', l.polled_at), '%Y-%m') AS month, m.stock_id, count(*) AS est_posts
  FROM post_mentions m JOIN latest l USING (id) GROUP BY 1, 2) c
JOIN (SELECT strftime(timezone('UTC', polled_at), '%Y-%m') AS month, count(*) AS posts FROM latest GROUP BY 1) t USING (month)
WHERE c.est_posts >= t.posts * 0.01
