SELECT metric, value,
       count(*) AS n_posts,
       count(*) / (SELECT count(*) FROM posts) AS share,
       sum(count(*)) OVER (PARTITION BY metric ORDER BY value) / (SELECT count(*) FROM posts)
           AS cum_share
FROM ($metric_values)
GROUP BY metric, value
