SELECT likes, comments, n_posts,
       n_posts / sum(n_posts) OVER () AS share,
       sum(n_posts) OVER (PARTITION BY likes) * sum(n_posts) OVER (PARTITION BY comments)
           / sum(n_posts) OVER () AS expected_posts,
       n_posts / expected_posts AS lift
FROM (SELECT likes, comments, count(*) AS n_posts FROM ($post_counts) GROUP BY ALL)
