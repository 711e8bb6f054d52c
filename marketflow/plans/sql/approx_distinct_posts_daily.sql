SELECT lower(subreddit) AS subreddit, CAST(timezone('UTC', polled_at) AS DATE) AS day,
       count(DISTINCT id) AS approx_posts
FROM post_polls GROUP BY 1, 2
