SELECT post_id, engagement, median(engagement) OVER () AS threshold,
       (engagement > threshold)::INT AS label
FROM ($post_counts)
