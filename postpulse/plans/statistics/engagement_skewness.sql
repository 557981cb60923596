SELECT metric, skewness FROM ($engagement_statistics_report)
