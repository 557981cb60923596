WITH per_post AS ($metric_values),
units AS (
    SELECT 'post' AS unit, metric, value FROM per_post
    UNION ALL
    SELECT 'author', metric, sum(value) FROM per_post WHERE user_id IS NOT NULL
    GROUP BY user_id, metric
    UNION ALL
    SELECT *, NULL FROM unnest(['post', 'author']) AS u, unnest(['likes', 'comments']) AS m
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY unit, metric ORDER BY value DESC) AS place,
           count(value) OVER (PARTITION BY unit, metric) AS n_units
    FROM units
)
SELECT unit, metric, n_units,
       coalesce(sum(value), 0)::BIGINT AS total,
       avg((value = 0)::INT) AS zero_share,
       sum(value) FILTER (place <= ceil(n_units / 100)) / nullif(total, 0) AS top_percent_share,
       sum(value * (n_units + 1 - 2 * place)) / nullif(n_units * total, 0) AS gini
FROM ranked
GROUP BY unit, metric, n_units
