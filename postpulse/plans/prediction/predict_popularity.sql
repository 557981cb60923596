SELECT post_id, content_length, prior_engagement, label, probability, prediction,
       if(label = prediction, 't', 'f') || if(prediction = 1, 'p', 'n') AS outcome
FROM ($scored_examples)
WHERE split = 'test'
