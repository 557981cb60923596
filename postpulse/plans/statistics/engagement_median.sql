SELECT metric, median FROM ($engagement_statistics_report)
