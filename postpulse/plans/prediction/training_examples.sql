SELECT post_id, content_length, prior_engagement, label, bucket, split FROM ($examples)
