SELECT accuracy FROM ($popularity_prediction_run)
