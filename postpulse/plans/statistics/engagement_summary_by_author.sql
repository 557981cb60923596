WITH observations AS (
    SELECT user_id AS grp, metric, value FROM ($metric_values) WHERE user_id IS NOT NULL
)
SELECT grp AS user_id, metric, n_posts, mean, median, mode, q1, q3, iqr, stddev, min_value,
       max_value, population_stddev
FROM ($group_statistics)
