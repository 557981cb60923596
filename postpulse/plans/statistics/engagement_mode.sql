SELECT metric, mode FROM ($engagement_statistics_report)
