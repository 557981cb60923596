WITH observations AS (SELECT period AS grp, metric, value FROM ($period_values)),
described AS ($group_statistics)
SELECT grp AS period, l.n_posts,
       l.value_range - c.value_range AS range_diff,
       l.iqr - c.iqr AS iqr_diff,
       l.stddev / nullif(c.stddev, 0) AS stddev_ratio,
       ['comments', 'tie', 'likes'][2 + sign(range_diff)] AS wider,
       ['likes', 'tie', 'comments'][2 + sign(round(l.stddev - c.stddev, 10))] AS more_concentrated,
       ['likes', 'tie', 'comments'][2 + sign(round(abs(l.skewness) - abs(c.skewness), 10))]
           AS more_symmetric
FROM described l JOIN described c USING (grp)
WHERE l.metric = 'likes' AND c.metric = 'comments'
