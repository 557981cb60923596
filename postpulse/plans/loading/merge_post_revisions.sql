WITH winners AS (
    SELECT * FROM post_revisions
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY revised_at DESC, revision_id DESC) = 1
), remaining AS (
    SELECT post_id, user_id, content, created_at, revised_at FROM winners WHERE NOT deleted
    UNION ALL
    SELECT post_id, user_id, content, created_at, NULL FROM posts ANTI JOIN winners USING (post_id)
)
SELECT *, coalesce(length(content), 0) AS content_length FROM remaining
