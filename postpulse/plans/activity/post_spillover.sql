SELECT p.post_id, p.user_id,
       count(*) FILTER (ts >= p.created_at AND kind = 'like') AS spillover_likes,
       count(*) FILTER (ts >= p.created_at AND kind = 'comment') AS spillover_comments,
       count(DISTINCT r.post_id) FILTER (ts >= p.created_at) AS n_posts_reached,
       count(*) FILTER (ts < p.created_at) AS day_before_engagement
FROM posts p
LEFT JOIN ($received_reactions) r
  ON r.author_id = p.user_id AND r.post_id != p.post_id
 AND ts >= p.created_at - INTERVAL 24 HOUR AND ts < p.created_at + INTERVAL 24 HOUR
GROUP BY p.post_id, p.user_id
