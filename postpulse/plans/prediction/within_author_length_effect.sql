WITH measured AS (
    SELECT p.user_id, ln(1 + coalesce(length(content), 0)) AS x, ln(1 + engagement) AS y
    FROM posts p JOIN ($post_counts) USING (post_id) WHERE p.user_id IS NOT NULL
), centred AS (
    SELECT 'pooled' AS comparison, user_id, x - avg(x) OVER () AS dx, y - avg(y) OVER () AS dy FROM measured
    UNION ALL
    SELECT 'between', user_id, avg(x) OVER own - avg(x) OVER (), avg(y) OVER own - avg(y) OVER ()
    FROM measured WINDOW own AS (PARTITION BY user_id)
    UNION ALL
    SELECT 'within', user_id, x - avg(x) OVER own, y - avg(y) OVER own
    FROM measured WINDOW own AS (PARTITION BY user_id) QUALIFY min(x) OVER own < max(x) OVER own
), slopes AS (
    SELECT comparison, if(avg(dx * dx) > 1e-12, sum(dx * dy) / sum(dx * dx), NULL) AS slope
    FROM centred GROUP BY comparison
), authors AS (
    SELECT comparison, slope, count(*) AS n, sum(dx * dx) AS scatter, sum(dx * (dy - slope * dx)) AS pull
    FROM centred JOIN slopes USING (comparison) GROUP BY comparison, slope, user_id
)
SELECT comparison, count(n) AS n_authors, coalesce(sum(n), 0)::BIGINT AS n_posts, max(slope) AS elasticity,
       sqrt(count(n) / nullif(count(n) - 1, 0) * sum(pull * pull)) / sum(scatter) AS std_error
FROM (SELECT unnest(['pooled', 'between', 'within']) AS comparison) LEFT JOIN authors USING (comparison)
GROUP BY comparison
