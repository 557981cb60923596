SELECT post_id, likes AS value, cum_share FROM ($like_outlier_extremity)
