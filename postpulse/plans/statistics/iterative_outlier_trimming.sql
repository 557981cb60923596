WITH RECURSIVE remaining(metric, passes, kept) AS (
    SELECT metric, 0, list(value) FROM ($metric_values) GROUP BY metric
    UNION ALL
    SELECT metric, passes + 1,
           list_filter(kept, lambda value: abs(value - mean) <= 3 * stddev) AS within
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS stddev FROM remaining)
    WHERE len(kept) > 1 AND len(within) < len(kept)
)
SELECT metric,
       passes AS n_rounds,
       (SELECT count(*) FROM posts) - len(kept) AS n_removed,
       len(kept) AS n_kept,
       list_avg(kept) AS mean,
       list_stddev_samp(kept) AS stddev,
       list_max(kept) AS max_kept
FROM remaining
QUALIFY passes = max(passes) OVER (PARTITION BY metric)
