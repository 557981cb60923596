WITH examples AS MATERIALIZED ($examples),
months AS (SELECT DISTINCT date_trunc('month', created_at) AS model FROM posts),
observed AS (
    SELECT model, e.post_id, content_length, prior_engagement,
           if(created_at < model, 'train', 'test') AS role,
           count(ts) FILTER (ts < model OR created_at >= model) AS engagement
    FROM months
    JOIN examples e ON date_trunc('month', created_at) <= model
    LEFT JOIN ($reactions) USING (post_id)
    GROUP BY ALL
), thresholds AS (
    SELECT model, median(engagement) AS threshold FROM observed WHERE role = 'train'
    GROUP BY model HAVING max(engagement) > threshold
), design AS MATERIALIZED (
    SELECT model, content_length AS x1, prior_engagement AS x2, 0 AS x3,
           (engagement > threshold)::INT AS label, 1 AS weight, 0 AS penalty, role
    FROM observed JOIN thresholds USING (model)
), judged AS (SELECT *, model AS grp FROM ($scored_design))
SELECT strftime(grp, '%Y-%m') AS test_month, n_train, n_test, threshold, accuracy, precision, recall
FROM ($classification_metrics) JOIN thresholds ON model = grp
