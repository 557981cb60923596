WITH judged AS (SELECT *, model AS grp FROM ($scored_examples))
SELECT n_train, n_test, tp, fp, fn, tn, accuracy, precision, recall FROM ($classification_metrics)
