SELECT post_id, user_id, content, created_at,
       strftime(created_at, '%Y-%m') AS created_month,
       coalesce(length(content), 0) AS content_length
FROM posts
