-- New posts with the features that the model reads.
SELECT p.post_id, p.created_at, coalesce(length(content), 0) AS content_length,
       count(r.ts) AS prior_engagement
FROM new_posts p
LEFT JOIN ($received_reactions) r ON r.author_id = p.user_id AND r.ts < p.created_at
GROUP BY ALL
