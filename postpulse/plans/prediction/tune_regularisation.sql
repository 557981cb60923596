WITH design AS MATERIALIZED (
    SELECT model, content_length AS x1, prior_engagement AS x2, 0 AS x3, label,
           1 AS weight, model::DOUBLE AS penalty, if(bucket < 60, 'train', 'test') AS role
    FROM ($examples), unnest(['0', '0.001', '0.01', '0.1', '1']) AS penalties(model)
    WHERE bucket < 80
), judged AS (SELECT *, model AS grp FROM ($scored_design))
SELECT grp AS penalty, intercept, length_coefficient, history_coefficient,
       log_loss AS validation_log_loss,
       row_number() OVER (ORDER BY log_loss, grp::DOUBLE) = 1 AS chosen
FROM ($classification_metrics)
