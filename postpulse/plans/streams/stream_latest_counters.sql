SELECT *, likes >= 4 AS like_outlier FROM ($latest_counters)
