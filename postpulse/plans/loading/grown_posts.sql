-- The posts and those that the enclosing statement's lines add, with the day they are there from.
SELECT post_id, user_id, content, created_at, '' AS since FROM posts
UNION ALL
SELECT post_id, user_id, content, ts, feed_day FROM lines WHERE adds_post
