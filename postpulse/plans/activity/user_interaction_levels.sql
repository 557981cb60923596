WITH authors AS (
    SELECT user_id, count(*) AS n_posts, sum(likes)::BIGINT AS likes,
           sum(comments)::BIGINT AS comments, max(created_at) AS last_at
    FROM ($post_counts) WHERE user_id IS NOT NULL GROUP BY user_id
), actors AS (
    SELECT user_id, count(*) FILTER (kind = 'like') AS likes,
           count(*) FILTER (kind = 'comment') AS comments,
           count(DISTINCT post_id) AS n_posts, max(ts) AS last_at
    FROM ($reactions) WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id,
       coalesce(authors.n_posts, 0) AS n_posts,
       coalesce(authors.likes, 0) AS likes_received,
       coalesce(authors.comments, 0) AS comments_received,
       coalesce(actors.likes, 0) AS likes_made,
       coalesce(actors.comments, 0) AS comments_made,
       coalesce(actors.n_posts, 0) AS n_posts_reacted_to,
       greatest(authors.last_at, actors.last_at) AS last_active_at
FROM authors FULL JOIN actors USING (user_id)
