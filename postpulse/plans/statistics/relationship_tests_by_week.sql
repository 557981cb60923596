WITH pairs AS (
    SELECT date_trunc('week', created_at)::DATE AS grp, likes, comments FROM ($post_counts)
), scaled AS (
    SELECT * EXCLUDE (significant), p_value * count(p_value) OVER (PARTITION BY test) AS product
    FROM ($t_tests)
)
SELECT grp AS week_start, test, n, estimate, t_stat, dof, p_value,
       if(product > 1, 1, product) AS adjusted_p_value,
       product < 0.05 AS significant
FROM scaled
