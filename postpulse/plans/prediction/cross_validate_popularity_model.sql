WITH design AS MATERIALIZED (
    SELECT model, content_length AS x1, prior_engagement AS x2, 0 AS x3, label,
           1 AS weight, 0 AS penalty, if(bucket % 5 = model, 'test', 'train') AS role
    FROM ($examples), range(5) AS folds(model)
), judged AS (SELECT *, model AS grp FROM ($scored_design))
SELECT grp::INT AS fold, n_train, n_test, intercept, length_coefficient, history_coefficient,
       accuracy, precision, recall
FROM ($classification_metrics)
