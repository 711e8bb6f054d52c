WITH msgs AS (
  SELECT TRY_CAST(decode(value) AS JSON) AS j FROM post_messages WHERE topic = 'reddit-stream' AND coalesce(json_valid(TRY(decode(value))), false)
), events AS (
  SELECT lower(j->>'$.subreddit') AS subreddit, j->>'$.id' AS id, j->>'$.date_created_utc' AS t
  FROM msgs WHERE json_type(j) = 'OBJECT' AND j->>'$.subreddit' IS NOT NULL
), timed AS (
  SELECT subreddit, id,
         CASE WHEN regexp_full_match(t, '[0-9]+') THEN
                CASE WHEN TRY_CAST(t AS HUGEINT) <= 253402300799 THEN make_timestamp(TRY_CAST(t AS BIGINT) * 1000000) END
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS posted
  FROM events
), opened AS (
  SELECT *, coalesce(posted > lag(posted) OVER (PARTITION BY subreddit ORDER BY posted) + INTERVAL 60 MINUTE, true)::INT AS opens FROM timed WHERE posted IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY subreddit ORDER BY posted ROWS UNBOUNDED PRECEDING) AS burst FROM opened
)
SELECT subreddit, min(posted) AS burst_start, max(posted) AS burst_end, count(*) AS n_messages, count(DISTINCT id) AS n_posts
FROM numbered GROUP BY subreddit, burst
