WITH observations AS (SELECT 0 AS grp, metric, value FROM ($metric_values))
SELECT * EXCLUDE (grp, population_stddev) FROM ($group_statistics)
