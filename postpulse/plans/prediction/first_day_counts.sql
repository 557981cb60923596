-- Every post with the reactions of its first 24 hours.
SELECT p.post_id, created_at,
       count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments,
       min(ts) AS first_reaction_at
FROM posts p LEFT JOIN ($reactions) r
    ON r.post_id = p.post_id AND ts >= created_at AND ts < created_at + INTERVAL 1 DAY
GROUP BY ALL
