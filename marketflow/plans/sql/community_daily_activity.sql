SELECT lower(subreddit) AS subreddit, CAST(timezone('UTC', polled_at) AS DATE) AS day,
       count(DISTINCT poll_id) AS n_polls, count(DISTINCT id) AS n_posts, max(score) AS max_score
FROM post_polls GROUP BY 1, 2
