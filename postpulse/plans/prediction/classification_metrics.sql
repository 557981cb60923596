-- Per grp of the enclosing statement's judged rows, the metrics on those of role 'test'.
SELECT grp,
       count(*) FILTER (role = 'train') AS n_train,
       count(*) FILTER (role = 'test') AS n_test,
       count(*) FILTER (role = 'test' AND label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (role = 'test' AND label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (role = 'test' AND label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (role = 'test' AND label = 0 AND prediction = 0) AS tn,
       (tp + tn) / nullif(n_test, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall,
       avg(loss) FILTER (role = 'test') AS log_loss,
       any_value(b0) AS intercept,
       any_value(b1) AS length_coefficient,
       any_value(b2) AS history_coefficient
FROM judged
GROUP BY grp
