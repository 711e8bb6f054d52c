WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, hot_rank ORDER BY landed_at) AS c FROM post_polls) WHERE c = 1
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY hot_rank) AS r FROM dedup
    WHERE lower(subreddit) IN ('trading', 'stockmarket', 'investing', 'stocks', 'wallstreetbets'))
  WHERE r <= 10
),
obs AS (
  SELECT poll_id, id, subreddit, url, replace(title, chr(39), '') AS title, score, num_comments,
         ups - score AS downvotes, ups,
         CASE WHEN NOT CAST(created_utc AS VARCHAR) IN ('nan', '-nan') AND created_utc < 253402300800 AND created_utc > -62135596800
              THEN make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) END AS date_created_utc
  FROM kept
)
SELECT poll_id, id, title FROM obs
WHERE date_created_utc IS NOT NULL
  AND lower(title) LIKE '%' || lower((SELECT min(upper(trim(stock_id))) FROM bar_feed b
                                      WHERE regexp_full_match(b.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                                        AND TRY_CAST(substr(b.date, 1, 10) AS DATE) IS NOT NULL)) || '%'
