SELECT post_id, metric, user_id, value,
       q1 - 1.5 * iqr AS lower_fence,
       q3 + 1.5 * iqr AS upper_fence,
       CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
FROM ($metric_values) JOIN ($engagement_summary_by_author) USING (user_id, metric)
WHERE value NOT BETWEEN lower_fence AND upper_fence
