WITH happenings(kind, user_id, happened_at) AS (
    SELECT 'post', user_id, created_at FROM posts
    UNION ALL
    SELECT 'received', author_id, ts FROM ($received_reactions)
    UNION ALL
    SELECT 'made', user_id, ts FROM ($reactions)
), earlier AS (
    SELECT post_id, kind, happened_at, happened_at >= created_at - INTERVAL 30 DAY AS recent
    FROM posts p LEFT JOIN happenings h ON h.user_id = p.user_id AND happened_at < created_at
)
SELECT post_id,
       count(*) FILTER (recent AND kind = 'post') AS recent_posts,
       count(*) FILTER (recent AND kind = 'received') AS recent_received,
       count(*) FILTER (recent AND kind = 'made') AS recent_made,
       max(happened_at) FILTER (kind = 'post') AS previous_post_at
FROM earlier
GROUP BY post_id
