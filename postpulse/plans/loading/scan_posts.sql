SELECT post_id, user_id, content, created_at FROM posts
