WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM ($reactions) WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS session_number
    FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, session_number,
       count(*) FILTER (kind = 'like') AS likes, count(*) FILTER (kind = 'comment') AS comments,
       count(DISTINCT post_id) AS n_posts
FROM numbered
GROUP BY user_id, session_number
