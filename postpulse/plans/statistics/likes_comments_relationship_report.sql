WITH pairs AS (SELECT 0 AS grp, likes, comments FROM ($post_counts))
SELECT * EXCLUDE (grp) FROM ($t_tests)
