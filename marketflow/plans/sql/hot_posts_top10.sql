WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, hot_rank ORDER BY landed_at) AS c FROM post_polls) WHERE c = 1
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY hot_rank) AS r FROM dedup
    WHERE lower(subreddit) IN ('trading', 'stockmarket', 'investing', 'stocks', 'wallstreetbets'))
  WHERE r <= 10
)
SELECT poll_id, hot_rank, id, subreddit FROM kept
