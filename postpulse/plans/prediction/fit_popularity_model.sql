SELECT unnest(['intercept', 'content_length', 'prior_engagement']) AS term,
       unnest(any_value([b0, b1, b2])) AS coefficient
FROM ($scored_examples)
