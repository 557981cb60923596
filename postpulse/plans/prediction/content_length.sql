SELECT post_id, coalesce(length(content), 0) AS content_length FROM posts
