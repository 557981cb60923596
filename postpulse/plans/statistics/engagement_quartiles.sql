SELECT metric, q1, median AS q2, q3 FROM ($engagement_statistics_report)
