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
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
         CASE WHEN NOT coalesce(json_valid(v), false) OR json_type(v) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_extract_string(v, '$.id'), '') = '' THEN 'no_id'
              WHEN (CASE WHEN regexp_full_match(json_extract_string(v, '$.date_created_utc'), '[0-9]+')
          THEN CASE WHEN TRY_CAST(json_extract_string(v, '$.date_created_utc') AS HUGEINT) <= 253402300799 THEN make_timestamp(CAST(json_extract_string(v, '$.date_created_utc') AS BIGINT) * 1000000) END
          WHEN regexp_full_match(json_extract_string(v, '$.date_created_utc'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(json_extract_string(v, '$.date_created_utc'), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time'
         END AS reason
  FROM msgs) WHERE reason IS NOT NULL
