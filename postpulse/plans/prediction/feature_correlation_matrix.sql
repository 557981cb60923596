WITH variables AS (
    SELECT post_id, name, value
    FROM (SELECT * FROM ($examples) JOIN ($prior_activity) USING (post_id))
    UNPIVOT (value FOR name IN (
        likes, comments, content_length, prior_engagement, label, prior_activity))
), ranked AS (
    SELECT *, rank() OVER by_value + count(*) OVER by_value AS rank
    FROM variables WINDOW by_value AS (PARTITION BY name ORDER BY value)
)
SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS n_posts,
       nullif(corr(a.value, b.value), 'NaN') AS pearson,
       nullif(corr(a.rank, b.rank), 'NaN') AS spearman
FROM ranked a JOIN ranked b ON a.post_id = b.post_id AND a.name < b.name
GROUP BY ALL
