-- Likes and comments on known posts, with the post's author and time.
SELECT r.*, p.user_id AS author_id, p.created_at FROM ($reactions) r JOIN posts p USING (post_id)
