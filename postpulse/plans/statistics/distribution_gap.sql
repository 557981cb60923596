WITH histograms AS (
    SELECT period, value,
           count(*) FILTER (metric = 'likes') AS likes,
           count(*) FILTER (metric = 'comments') AS comments
    FROM ($period_values) GROUP BY ALL
), gaps AS (
    SELECT *, abs(sum(likes - comments) OVER (PARTITION BY period ORDER BY value)) AS gap
    FROM histograms
)
SELECT period,
       sum(likes)::BIGINT AS n_posts,
       max(gap) / n_posts AS max_gap,
       if(max_gap = 0, 0, first(value ORDER BY gap DESC, value)) AS at_value,
       sum(least(likes, comments)) / n_posts AS overlap
FROM gaps
GROUP BY period
