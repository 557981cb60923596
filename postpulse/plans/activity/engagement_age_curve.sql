WITH by_age AS (
    SELECT kind, greatest(0, epoch_us(ts) - epoch_us(created_at)) // 3600000000 AS age_hours,
           count(*) AS n_interactions, count(DISTINCT post_id) AS n_posts
    FROM ($received_reactions) GROUP BY ALL
)
SELECT *,
       sum(n_interactions) OVER (PARTITION BY kind ORDER BY age_hours)
           / sum(n_interactions) OVER (PARTITION BY kind) AS cum_share
FROM by_age
