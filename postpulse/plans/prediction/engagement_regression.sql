WITH logs AS (
    SELECT split, ln(1 + content_length) AS a, ln(1 + prior_engagement) AS b,
           ln(1 + engagement) AS y
    FROM ($examples)
), fit AS (
    SELECT count(*) AS n_train,
           var_pop(a) * var_pop(b) - pow(covar_pop(a, b), 2) AS determinant,
           (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant
               AS length_coefficient,
           (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant
               AS history_coefficient,
           avg(y) - length_coefficient * avg(a) - history_coefficient * avg(b) AS intercept
    FROM logs WHERE split = 'train'
)
SELECT n_train, count(*) AS n_test, intercept, length_coefficient, history_coefficient,
       sqrt(avg(pow(y - intercept - length_coefficient * a - history_coefficient * b, 2))) AS rmse,
       1 - rmse * rmse / nullif(var_pop(y), 0) AS r_squared
FROM logs, fit
WHERE split = 'test'
GROUP BY n_train, intercept, length_coefficient, history_coefficient
