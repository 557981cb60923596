WITH measured AS (
    SELECT post_id, content, quantile_cont(coalesce(length(content), 0), [0.25, 0.5, 0.75]) OVER () AS quartiles
    FROM posts
), facts AS (
    SELECT post_id, user_id, kind AS by_kind, strftime(ts, '%Y-%m') AS by_month,
           if(content IS NULL, 'none', (1 + len([q FOR q IN quartiles IF q < length(content)]))::VARCHAR) AS by_band
    FROM ($reactions) JOIN measured USING (post_id)
)
SELECT coalesce(by_month, 'all') AS month, coalesce(by_band, 'all') AS length_band,
       coalesce(by_kind, 'all') AS kind, count(*) AS n_interactions,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_actors
FROM facts
GROUP BY CUBE (by_month, by_band, by_kind)
HAVING count(*) > 0
