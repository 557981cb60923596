-- The four tests for each group of the enclosing statement's pairs(grp, likes, comments).
-- With t = sqrt(dof) * tan(u), Student's density is proportional to cos(u)^(dof - 1). Simpson's
-- rule integrates it over the tail, or for few degrees of freedom over the smoother centre.
WITH moments AS (
    SELECT grp, count(likes) AS n, avg(likes - comments) AS diff,
           var_samp(likes) AS a, var_samp(comments) AS b, var_samp(likes - comments) AS d,
           round(covar_samp(likes, comments) / nullif(sqrt(a * b), 0), 14) AS r
    FROM pairs GROUP BY grp
), raw(grp, test, n, estimate, t_stat, dof) AS (
    SELECT grp, 'correlation', n, r, r * sqrt(greatest(n - 2, 0) / nullif(1 - r * r, 0)), n - 2
    FROM moments
    UNION ALL
    SELECT grp, 'paired', n, diff, diff / nullif(sqrt(d / n), 0), n - 1 FROM moments
    UNION ALL
    SELECT grp, 'student', n, diff, diff / nullif(sqrt((a + b) / n), 0), 2 * n - 2 FROM moments
    UNION ALL
    SELECT grp, 'welch', n, diff, diff / nullif(sqrt((a + b) / n), 0),
           (n - 1) * (a + b) * (a + b) / nullif(a * a + b * b, 0)
    FROM moments
), tests AS (
    SELECT * REPLACE (if(dof >= 1, t_stat, NULL) AS t_stat, if(dof >= 1, dof, NULL) AS dof) FROM raw
), spans AS (
    SELECT *, atan(abs(t_stat) / sqrt(dof)) AS angle, dof < 10 AS central,
           if(central, 0, angle) AS start,
           if(central, angle, least(pi() / 2 - angle, 10 / sqrt(dof))) / 4000 AS width
    FROM tests
), tails AS (
    SELECT grp, test,
           2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * width / 3
               * sum(CASE WHEN i IN (0, 4000) THEN 1 ELSE 2 + 2 * (i % 2) END
                     * pow(abs(cos(start + i * width)), dof - 1)) AS mass,
           if(central, 1 - mass, mass) AS tail
    FROM spans, range(4001) AS steps(i)
    GROUP BY grp, test, dof, width, central
)
SELECT tests.*,
       CASE WHEN tail < 1e-12 OR (test = 'correlation' AND abs(estimate) = 1 AND n > 2) THEN 0
            ELSE tail END AS p_value,
       p_value < 0.05 AS significant
FROM tests JOIN tails USING (grp, test)
