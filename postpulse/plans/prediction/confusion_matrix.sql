SELECT tp, fp, fn, tn FROM ($popularity_prediction_run)
