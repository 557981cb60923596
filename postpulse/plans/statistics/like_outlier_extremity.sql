SELECT post_id, likes,
       cume_dist() OVER (ORDER BY likes) AS cum_share,
       rank() OVER (ORDER BY likes DESC) - 1 AS n_posts_above
FROM ($post_counts)
QUALIFY likes >= 4
