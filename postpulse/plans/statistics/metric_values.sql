-- One row per post and metric.
SELECT post_id, user_id, created_at,
       unnest(['likes', 'comments']) AS metric, unnest([likes, comments]) AS value
FROM ($post_counts)
