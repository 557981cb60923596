WITH observations AS (
    SELECT 0 AS grp, unnest(['likes', 'comments']) AS metric, unnest([likes, comments]) AS value
    FROM ($latest_counters)
), skipped AS (
    SELECT metric, count(*) - count(value) AS n_unknown FROM observations GROUP BY metric
)
SELECT * EXCLUDE (grp, value_range, population_stddev)
         REPLACE (coalesce(n_posts, 0) AS n_posts,
                  coalesce(n_fence_outliers, 0) AS n_fence_outliers,
                  if(metric = 'likes', coalesce(n_cutoff_outliers, 0), NULL) AS n_cutoff_outliers)
FROM skipped LEFT JOIN ($group_statistics) USING (metric)
