-- Every post with its counts, features, label and split.
SELECT *, (engagement > median(engagement) OVER ())::INT AS label
FROM ($post_counts)
JOIN ($content_length) USING (post_id)
JOIN ($prior_engagement) USING (post_id)
JOIN ($train_test_split) USING (post_id)
