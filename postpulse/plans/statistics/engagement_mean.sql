SELECT metric, mean FROM ($engagement_statistics_report)
