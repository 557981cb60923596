SELECT post_id, (row_number() OVER (ORDER BY logit DESC, post_id))::INT AS place,
       content_length, prior_engagement, logit, probability
FROM ($scored_examples)
WHERE split = 'test'
QUALIFY place <= 10
