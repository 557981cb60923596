WITH pairs AS (SELECT period AS grp, likes, comments FROM ($period_counts))
SELECT grp AS period, * EXCLUDE (grp) FROM ($pair_statistics)
