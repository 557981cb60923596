WITH judged AS (
    SELECT * REPLACE ((probability > grp / 100)::INT AS prediction)
    FROM ($scored_examples), range(5, 100, 5) AS cutoffs(grp)
)
SELECT grp::INT AS cutoff_pct, tp, fp, fn, tn, accuracy, precision, recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM ($classification_metrics)
