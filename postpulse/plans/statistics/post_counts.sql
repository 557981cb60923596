-- Every post with its counts.
SELECT p.post_id, p.user_id, p.created_at,
       count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments,
       count(kind) AS engagement
FROM posts p LEFT JOIN ($reactions) USING (post_id)
GROUP BY ALL
