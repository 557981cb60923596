WITH observations AS (
    SELECT {grain: grain, period_start: date_trunc(grain, created_at)::DATE} AS grp, metric, value
    FROM ($metric_values), unnest(['day', 'week', 'month']) AS grains(grain)
)
SELECT grp.grain, grp.period_start, metric, n_posts, mean, median, mode, q1, q3, iqr, stddev,
       min_value, max_value
FROM ($group_statistics)
