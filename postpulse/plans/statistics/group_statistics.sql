-- The statistics of each group of the enclosing statement's observations(grp, metric, value).
SELECT grp, metric,
       count(*) AS n_posts,
       avg(value) AS mean,
       quantile_cont(value, 0.5) AS median,
       first(value ORDER BY frequency DESC, value) AS mode,
       quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.75) AS q3,
       q3 - q1 AS iqr,
       stddev_samp(value) AS stddev,
       min(value) AS min_value,
       max(value) AS max_value,
       max_value - min_value AS value_range,
       avg(pow(deviation, 3)) / nullif(pow(avg(pow(deviation, 2)), 1.5), 0) AS skewness,
       count(*) FILTER (value NOT BETWEEN 2.5 * low - 1.5 * high AND 2.5 * high - 1.5 * low)
           AS n_fence_outliers,
       CASE WHEN metric = 'likes' THEN count(*) FILTER (value >= 4) END AS n_cutoff_outliers,
       stddev_pop(value) AS population_stddev
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY grp, metric, value) AS frequency,
           value - avg(value) OVER whole AS deviation,
           quantile_cont(value, 0.25) OVER whole AS low,
           quantile_cont(value, 0.75) OVER whole AS high
    FROM observations
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY grp, metric)
)
GROUP BY grp, metric
