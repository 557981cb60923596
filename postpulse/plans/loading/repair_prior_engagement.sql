SELECT p.post_id, p.user_id,
       count(*) FILTER (r.collected_at < p.created_at) AS known_at_creation,
       count(*) AS prior_engagement,
       prior_engagement - known_at_creation AS correction
FROM posts p JOIN ($received_reactions) r ON r.author_id = p.user_id AND r.ts < p.created_at
GROUP BY p.post_id, p.user_id
HAVING correction > 0
