WITH counts AS ($period_counts),
ranked AS (
    SELECT period, likes > comments AS positive,
           (rank() OVER by_size + count(*) OVER by_size) / 2 AS rank,
           count(*) OVER (PARTITION BY period, abs(likes - comments)) AS tied
    FROM counts
    WHERE likes != comments
    WINDOW by_size AS (PARTITION BY period ORDER BY abs(likes - comments))
), tested AS (
    SELECT period,
           count(rank) AS n,
           coalesce(sum(rank) FILTER (positive), 0) AS w_plus,
           (w_plus - n * (n + 1) / 4)
               / sqrt(n / 24 * (n + 1) * (2 * n + 1) - sum(tied * tied - 1) / 48) AS z_stat
    FROM (SELECT DISTINCT period FROM counts) LEFT JOIN ranked USING (period)
    GROUP BY period
), integrated AS (
    -- Simpson's rule over the normal tail.
    SELECT period, n, w_plus, z_stat,
           sum(CASE WHEN i IN (0, 5000) THEN 1 ELSE 2 + 2 * (i % 2) END
               * exp(-pow(abs(z_stat) + i / 500, 2) / 2)) / 1500 * sqrt(2 / pi()) AS tail
    FROM tested, range(5001) AS steps(i)
    GROUP BY ALL
)
SELECT period, n, w_plus, z_stat, if(tail < 1e-12, 0, tail) AS p_value FROM integrated
