SELECT least(floor(probability * 10), 9)::INT AS band,
       count(*) AS n_posts,
       count(*) FILTER (label = 1) AS n_popular,
       avg(probability) AS mean_probability,
       avg(label) AS popular_share
FROM ($scored_examples)
WHERE split = 'test'
GROUP BY band
