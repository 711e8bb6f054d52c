SELECT CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS n_polls,
       count(*) FILTER (WHERE epoch_us(landed) - epoch_us(polled_at) > 3600000000) AS late_polls,
       max(CAST(trunc((epoch_us(landed) - epoch_us(polled_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM (SELECT poll_id, min(polled_at) AS polled_at, min(landed_at) AS landed FROM post_polls GROUP BY 1)
GROUP BY 1
