WITH counts AS ($period_counts),
ranked AS (
    SELECT period,
           rank() OVER by_likes + count(*) OVER by_likes AS x,
           rank() OVER by_comments + count(*) OVER by_comments AS y
    FROM counts
    WINDOW by_likes AS (PARTITION BY period ORDER BY likes),
           by_comments AS (PARTITION BY period ORDER BY comments)
), spearman AS (
    SELECT period, count(*) AS n_posts, nullif(corr(x, y), 'NaN') AS spearman
    FROM ranked GROUP BY period
), cells AS (
    SELECT period, likes, comments, count(*) AS n FROM counts GROUP BY ALL
), kendall AS (
    SELECT period,
           sum(a.n * b.n * sign(a.likes - b.likes) * sign(a.comments - b.comments))
               / sqrt(sum(a.n * b.n) FILTER (a.likes != b.likes)
                      * sum(a.n * b.n) FILTER (a.comments != b.comments)) AS kendall_tau_b
    FROM cells a JOIN cells b USING (period)
    GROUP BY period
)
SELECT * FROM spearman JOIN kendall USING (period)
