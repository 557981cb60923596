SELECT precision FROM ($popularity_prediction_run)
