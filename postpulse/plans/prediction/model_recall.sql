SELECT recall FROM ($popularity_prediction_run)
