SELECT interaction_id, post_id, user_id, kind, ts, n_copies,
       CASE WHEN kind IS NULL OR kind NOT IN ('like', 'comment') THEN 'other_kind'
            WHEN post_id NOT IN (SELECT post_id FROM posts) THEN 'unknown_post'
            ELSE 'accepted' END AS status
FROM (SELECT *, count(*) AS n_copies FROM interactions GROUP BY ALL)
