-- New posts, scored by the popularity model.
SELECT post_id, created_at, content_length, prior_engagement,
       1 / (1 + exp(-(b0 + b1 * content_length + b2 * prior_engagement))) AS probability,
       (probability > 0.5)::INT AS prediction
FROM ($new_post_features), (SELECT DISTINCT b0, b1, b2 FROM ($scored_examples))
