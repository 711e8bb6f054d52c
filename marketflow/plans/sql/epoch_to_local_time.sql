SELECT id, CASE WHEN NOT CAST(created_utc AS VARCHAR) IN ('nan', '-nan') AND created_utc < 253402300800 AND created_utc > -62135596800
                THEN make_timestamp(CAST(trunc(created_utc) AS BIGINT) * 1000000) END AS local_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY poll_id DESC, hot_rank ASC) AS r FROM post_polls)
WHERE r = 1
