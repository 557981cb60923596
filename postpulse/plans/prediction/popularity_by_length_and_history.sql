WITH with_quartiles AS (
    SELECT *,
           quantile_cont(content_length, [0.25, 0.5, 0.75]) OVER () AS lengths,
           quantile_cont(prior_engagement, [0.25, 0.5, 0.75]) OVER () AS histories
    FROM ($examples)
)
SELECT 1 + len([q FOR q IN lengths IF q < content_length])::INT AS length_band,
       1 + len([q FOR q IN histories IF q < prior_engagement])::INT AS history_band,
       count(*) AS n_posts,
       count(*) FILTER (label = 1) AS n_popular,
       avg(label) AS popular_share,
       median(engagement) AS median_engagement
FROM with_quartiles
GROUP BY ALL
