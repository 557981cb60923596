WITH latest AS ($latest_counters),
pairs AS (
    SELECT 0 AS grp, likes, comments FROM latest WHERE likes + comments IS NOT NULL
    UNION ALL
    SELECT 0, NULL, NULL
)
SELECT test, n, (SELECT count(*) FROM latest) - n AS n_dropped,
       estimate, t_stat, dof, p_value, significant
FROM ($t_tests)
