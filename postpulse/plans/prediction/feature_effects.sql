SELECT *,
       coefficient * feature_stddev AS std_coefficient,
       exp(coefficient) AS odds_ratio_per_unit,
       exp(std_coefficient) AS odds_ratio_per_sd
FROM (
    SELECT unnest(['content_length', 'prior_engagement']) AS feature,
           unnest(any_value([b1, b2])) AS coefficient,
           unnest([stddev_samp(x1), stddev_samp(x2)]) AS feature_stddev
    FROM ($scored_examples) WHERE split = 'train'
)
