SELECT post_id, metric, value,
       q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM ($metric_values) JOIN ($engagement_quartiles) USING (metric)
WHERE value NOT BETWEEN lower_fence AND upper_fence
