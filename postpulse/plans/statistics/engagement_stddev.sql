SELECT metric, stddev FROM ($engagement_statistics_report)
