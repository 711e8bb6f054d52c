WITH raw_msgs AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS v
  FROM post_messages WHERE topic = 'reddit-stream'
), msgs AS (
  SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN json_type(v) = 'OBJECT' ELSE false END AS ok
  FROM raw_msgs
), objs AS (
  SELECT *, json_extract_string(v, '$.date_created_utc') AS raw FROM msgs
  WHERE coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT'
)
SELECT time_bucket(INTERVAL 1 HOUR, et) AS window_start, time_bucket(INTERVAL 1 HOUR, et) + INTERVAL 1 HOUR AS window_end,
       lower(sub) AS subreddit, count(*) AS n_messages, count(DISTINCT pid) AS n_posts
FROM (SELECT json_extract_string(v, '$.subreddit') AS sub, json_extract_string(v, '$.id') AS pid,
             CASE WHEN regexp_full_match(json_extract_string(v, '$.date_created_utc'), '[0-9]+')
          THEN CASE WHEN TRY_CAST(json_extract_string(v, '$.date_created_utc') AS HUGEINT) <= 253402300799 THEN make_timestamp(CAST(json_extract_string(v, '$.date_created_utc') AS BIGINT) * 1000000) END
          WHEN regexp_full_match(json_extract_string(v, '$.date_created_utc'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(json_extract_string(v, '$.date_created_utc'), '%Y-%m-%d %H:%M:%S') END AS et
      FROM msgs WHERE coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT')
WHERE et IS NOT NULL AND sub IS NOT NULL
GROUP BY 1, 2, 3
