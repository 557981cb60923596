SELECT metric, iqr FROM ($engagement_statistics_report)
