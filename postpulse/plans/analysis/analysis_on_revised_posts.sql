WITH merged AS MATERIALIZED ($merge_post_revisions),
old AS MATERIALIZED ($scored_examples),
new AS MATERIALIZED (WITH posts AS (FROM merged) FROM ($scored_examples))
SELECT 'collected' AS version, *
FROM ($full_analysis_run),
     (SELECT median(engagement) AS threshold, any_value(b0) AS intercept,
             any_value(b1) AS length_coefficient, any_value(b2) AS history_coefficient
      FROM old),
     (SELECT 0 AS n_added, 0 AS n_removed, 0 AS n_prediction_changed)
UNION ALL
SELECT 'revised', *
FROM (WITH posts AS (FROM merged) FROM ($full_analysis_run)),
     (SELECT median(engagement), any_value(b0), any_value(b1), any_value(b2) FROM new),
     (SELECT count(*) FILTER (old.post_id IS NULL), count(*) FILTER (new.post_id IS NULL),
             count(*) FILTER (old.prediction != new.prediction)
      FROM old FULL JOIN new ON old.post_id = new.post_id)
