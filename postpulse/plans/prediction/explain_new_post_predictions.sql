WITH model AS (
    SELECT b0, b1, b2, avg(x1) AS mean_length, avg(x2) AS mean_history
    FROM ($scored_examples) WHERE split = 'train' GROUP BY ALL
)
SELECT post_id, content_length, prior_engagement,
       b0 + b1 * content_length + b2 * prior_engagement AS logit,
       1 / (1 + exp(-logit)) AS probability,
       (probability > 0.5)::INT AS prediction,
       b0 + b1 * mean_length + b2 * mean_history AS baseline_logit,
       b1 * (content_length - mean_length) AS content_length_effect,
       b2 * (prior_engagement - mean_history) AS prior_engagement_effect,
       if(abs(content_length_effect) > abs(prior_engagement_effect),
          'content_length', 'prior_engagement') AS main_reason
FROM ($new_post_features), model
