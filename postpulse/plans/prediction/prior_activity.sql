SELECT p.post_id, count(r.ts) AS prior_activity
FROM posts p LEFT JOIN ($reactions) r ON r.user_id = p.user_id AND r.ts < p.created_at
GROUP BY p.post_id
