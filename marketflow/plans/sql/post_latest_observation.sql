WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, hot_rank ASC) AS r
                 FROM post_polls) WHERE r = 1
)
SELECT id, subreddit, url, title, score, num_comments, ups, timezone('UTC', polled_at) AS last_polled_at,
       CASE WHEN NOT CAST(created_utc AS VARCHAR) IN ('nan', '-nan') AND created_utc < 253402300800 AND created_utc > -62135596800
            THEN make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) END AS created
FROM latest
