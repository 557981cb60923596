SELECT post_id, user_id, content_length, prior_engagement, engagement, probability
FROM ($scored_examples)
WHERE split = 'test' AND label = 1 AND prediction = 0
