-- Means, deviations and correlation per group of the enclosing pairs(grp, likes, comments).
SELECT grp,
       count(likes) AS n_posts,
       avg(likes) AS mean_likes,
       avg(comments) AS mean_comments,
       stddev_samp(likes) AS stddev_likes,
       stddev_samp(comments) AS stddev_comments,
       covar_samp(likes, comments) / nullif(stddev_likes * stddev_comments, 0) AS r,
       count(*) FILTER (likes >= 4) AS n_like_outliers
FROM pairs
GROUP BY grp
