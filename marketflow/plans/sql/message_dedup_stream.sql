SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS r
  FROM post_messages WHERE topic = 'reddit-stream') WHERE r = 1
