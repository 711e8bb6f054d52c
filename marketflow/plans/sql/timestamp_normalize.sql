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
SELECT "partition", "offset", raw, CASE WHEN regexp_full_match(raw, '[0-9]+')
          THEN CASE WHEN TRY_CAST(raw AS HUGEINT) <= 253402300799 THEN make_timestamp(CAST(raw AS BIGINT) * 1000000) END
          WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') END AS normalized,
       (CASE WHEN regexp_full_match(raw, '[0-9]+')
          THEN CASE WHEN TRY_CAST(raw AS HUGEINT) <= 253402300799 THEN make_timestamp(CAST(raw AS BIGINT) * 1000000) END
          WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL AS valid
FROM objs
