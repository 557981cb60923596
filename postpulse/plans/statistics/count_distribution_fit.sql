-- Bisection on ln(dispersion), with the slope of the likelihood written as a finite sum.
WITH RECURSIVE observed AS ($period_values),
moments AS (
    SELECT period, metric, count(*) AS n, avg(value) AS mean,
           count(*) * sum(value * (value - 1)) > sum(value) * sum(value) AS overdispersed
    FROM observed GROUP BY ALL
), exceeding AS (
    SELECT period, metric, j, count(*) AS n_above
    FROM (SELECT period, metric, unnest(range(value)) AS j FROM observed) GROUP BY ALL
), search(period, metric, point, stride) AS (
    SELECT period, metric, 0::DOUBLE, 10::DOUBLE FROM moments WHERE overdispersed
    UNION ALL
    SELECT period, metric,
           point + stride * sign(n * ln(1 + mean * exp(point)) - sum(n_above / (exp(-point) + j))),
           stride / 2
    FROM search JOIN moments USING (period, metric) JOIN exceeding USING (period, metric)
    WHERE stride > 1e-12
    GROUP BY period, metric, point, stride, n, mean
), fitted AS (
    SELECT period, metric, exp(arg_min(point, stride)) AS a FROM search GROUP BY ALL
)
SELECT period, metric, n AS n_posts, mean,
       coalesce(a, 0) AS dispersion,
       sum(CASE WHEN mean = 0 THEN 0
                WHEN a IS NULL THEN value * ln(mean) - mean
                ELSE lgamma(value + 1 / a) - lgamma(1 / a)
                    + value * ln(a * mean) - (value + 1 / a) * ln(1 + a * mean)
           END - lgamma(value + 1)) AS log_likelihood,
       coalesce(pow(1 + a * mean, -1 / a), exp(-mean)) AS fitted_zero_share,
       avg((value = 0)::INT) AS zero_share
FROM observed JOIN moments USING (period, metric) LEFT JOIN fitted USING (period, metric)
GROUP BY period, metric, n, mean, a
