SELECT p.post_id, count(r.ts) AS prior_engagement
FROM posts p LEFT JOIN ($received_reactions) r ON r.author_id = p.user_id AND r.ts < p.created_at
GROUP BY p.post_id
