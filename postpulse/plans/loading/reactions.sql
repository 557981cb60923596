-- Likes and comments, each once.
SELECT DISTINCT * FROM interactions WHERE kind IN ('like', 'comment')
