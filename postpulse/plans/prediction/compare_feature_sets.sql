WITH chosen AS (
    SELECT label, split,
           unnest(['length', 'received', 'length_received', 'length_made', 'all', 'all_log'])
               AS model,
           unnest([
               [content_length, 0, 0],
               [0, prior_engagement, 0],
               [content_length, prior_engagement, 0],
               [content_length, 0, prior_activity],
               [content_length, prior_engagement, prior_activity],
               [ln(1 + content_length), ln(1 + prior_engagement), ln(1 + prior_activity)]]) AS x
    FROM ($examples) JOIN ($prior_activity) USING (post_id)
), design AS MATERIALIZED (
    SELECT model, x[1] AS x1, x[2] AS x2, x[3] AS x3, label,
           1 AS weight, 0 AS penalty, split AS role
    FROM chosen
), judged AS (SELECT *, model AS grp FROM ($scored_design))
SELECT grp AS feature_set, n_test, accuracy, precision, recall, log_loss
FROM ($classification_metrics)
