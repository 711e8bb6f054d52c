WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, hot_rank ORDER BY landed_at) AS c FROM post_polls) WHERE c = 1
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY hot_rank) AS r FROM dedup
    WHERE lower(subreddit) IN ('trading', 'stockmarket', 'investing', 'stocks', 'wallstreetbets'))
  WHERE r <= 10
)
SELECT title, url, subreddit, CAST(score AS VARCHAR) AS score, CAST(num_comments AS VARCHAR) AS num_comments,
       CAST(ups AS VARCHAR) AS ups, id,
       coalesce(strftime(CASE WHEN NOT (CAST(created_utc AS VARCHAR) IN ('nan', '-nan')) AND created_utc < 253402300800
                                   AND created_utc > -62135596800
                              THEN make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) END,
                         '%Y-%m-%d %H:%M:%S'), '') AS date_created_utc,
       CAST(ups - score AS VARCHAR) AS downvotes
FROM kept
