WITH once AS (
    SELECT i.*, p.created_at
    FROM (SELECT DISTINCT * FROM interactions) i LEFT JOIN posts p USING (post_id)
), checks(check_name, n_checked, n_failed) AS (
    SELECT 'author_missing', count(*), count(*) FILTER (user_id IS NULL) FROM posts
    UNION ALL
    SELECT 'content_missing', count(*), count(*) FILTER (coalesce(content, '') = '') FROM posts
    UNION ALL
    SELECT 'repeated_row', count(*), count(*) - count(DISTINCT interaction_id) FROM interactions
    UNION ALL
    SELECT 'other_kind', count(*), count(*) - count(*) FILTER (kind IN ('like', 'comment'))
    FROM once
    UNION ALL
    SELECT 'unknown_post', count(*), count(*) FILTER (created_at IS NULL) FROM once
    UNION ALL
    SELECT 'actor_missing', count(*), count(*) FILTER (user_id IS NULL) FROM once
    UNION ALL
    SELECT 'before_post', count(*), count(*) FILTER (ts < created_at) FROM once
    UNION ALL
    SELECT 'collected_early', count(*), count(*) FILTER (collected_at < ts) FROM once
    UNION ALL
    SELECT 'collected_late', count(*), count(*) FILTER (collected_at > ts + INTERVAL 1 DAY)
    FROM once
    UNION ALL
    SELECT 'repeated_like', count(*), count(*) - count(DISTINCT (post_id, user_id))
    FROM once WHERE kind = 'like' AND user_id IS NOT NULL
)
SELECT * FROM checks
