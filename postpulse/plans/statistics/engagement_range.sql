SELECT metric, min_value, max_value, value_range FROM ($engagement_statistics_report)
