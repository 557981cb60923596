WITH relabelled AS (
    SELECT * REPLACE ((engagement > round(quantile_cont(engagement, 0.9) OVER (), 8))::INT AS label)
    FROM ($examples)
), design AS MATERIALIZED (
    SELECT model, content_length AS x1, prior_engagement AS x2, 0 AS x3, label,
           if(model = 'plain', 1, 1 / count(*) OVER (PARTITION BY model, split, label)) AS weight,
           0 AS penalty, split AS role
    FROM relabelled, unnest(['plain', 'balanced']) AS weightings(model)
), judged AS (SELECT *, model AS grp FROM ($scored_design))
SELECT grp AS weighting, tp, fp, fn, tn, precision, recall FROM ($classification_metrics)
