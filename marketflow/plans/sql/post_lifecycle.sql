SELECT id, timezone('UTC', min(polled_at)) AS first_seen, timezone('UTC', max(polled_at)) AS last_seen, count(DISTINCT poll_id) AS n_polls,
       min(hot_rank) AS best_rank, max(score) AS peak_score,
       count(DISTINCT poll_id) FILTER (WHERE hot_rank <= 10) AS top10_polls
FROM post_polls GROUP BY id
