-- One row per period, post and metric.
SELECT period, unnest(['likes', 'comments']) AS metric, unnest([likes, comments]) AS value
FROM ($period_counts)
