WITH information AS (
    SELECT any_value([b0, b1, b2]) AS coefficients,
           sum(v) AS h00, sum(v * x1) AS h01, sum(v * x2) AS h02,
           sum(v * x1 * x1) AS h11, sum(v * x1 * x2) AS h12, sum(v * x2 * x2) AS h22
    FROM (SELECT *, probability * (1 - probability) AS v FROM ($scored_examples))
    WHERE split = 'train'
), terms AS (
    SELECT unnest(['intercept', 'content_length', 'prior_engagement']) AS term,
           unnest(coefficients) AS coefficient,
           unnest([h11 * h22 - h12 * h12, h00 * h22 - h02 * h02, h00 * h11 - h01 * h01])
               AS cofactor,
           h00 * (h11 * h22 - h12 * h12) - h01 * (h01 * h22 - h12 * h02)
               + h02 * (h01 * h12 - h11 * h02) AS determinant
    FROM information
)
SELECT term, coefficient, sqrt(cofactor / nullif(determinant, 0)) AS std_error,
       coefficient / std_error AS z_stat, abs(z_stat) > 1.959964 AS significant
FROM terms
