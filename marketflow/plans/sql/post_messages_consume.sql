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
SELECT "partition", "offset", try(json_extract_string(v, '$.id')) AS id, try(json_extract_string(v, '$.subreddit')) AS subreddit, try(json_extract_string(v, '$.url')) AS url, try(json_extract_string(v, '$.title')) AS title, try(json_extract_string(v, '$.score')) AS score, try(json_extract_string(v, '$.num_comments')) AS num_comments, try(json_extract_string(v, '$.ups')) AS ups, try(json_extract_string(v, '$.downvotes')) AS downvotes,
       CASE WHEN regexp_full_match(try(json_extract_string(v, '$.date_created_utc')),
                                   '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(replace(try(json_extract_string(v, '$.date_created_utc')), 'T', ' '), '%Y-%m-%d %H:%M:%S') END
         AS date_created_utc
FROM msgs WHERE ok
UNION ALL
SELECT "partition", "offset", CAST(NULL AS VARCHAR) AS id, CAST(NULL AS VARCHAR) AS subreddit, CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS score, CAST(NULL AS VARCHAR) AS num_comments, CAST(NULL AS VARCHAR) AS ups, CAST(NULL AS VARCHAR) AS downvotes,
       CAST(NULL AS TIMESTAMP) AS date_created_utc
FROM msgs WHERE NOT ok
