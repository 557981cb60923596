WITH scored AS MATERIALIZED ($scored_examples),
popular AS (
    SELECT logit, count(*) OVER (ORDER BY logit DESC) AS n_found, count(*) OVER () AS n_popular
    FROM scored WHERE split = 'train' AND label = 1
), bars AS (
    SELECT grp, max(logit) AS bar
    FROM popular, unnest([70, 80, 90, 95]) AS targets(grp)
    WHERE 100 * n_found >= grp * n_popular
    GROUP BY grp
), judged AS (SELECT * REPLACE ((logit >= bar)::INT AS prediction) FROM scored, bars)
SELECT grp AS target_recall_pct, 1 / (1 + exp(-bar)) AS cutoff,
       tp, fp, fn, tn, accuracy, precision, recall
FROM ($classification_metrics) JOIN bars USING (grp)
