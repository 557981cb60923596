WITH ranked AS (
    SELECT split, label, loss,
           (rank() OVER rising + count(*) OVER rising) / 2 AS rank,
           avg(label) OVER (PARTITION BY split ORDER BY logit DESC) AS popular_share
    FROM ($scored_examples)
    WINDOW rising AS (PARTITION BY split ORDER BY logit)
)
SELECT split,
       count(*) AS n_posts,
       greatest(avg(label), 1 - avg(label)) AS majority_accuracy,
       (avg(rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc,
       avg(popular_share) FILTER (label = 1) AS average_precision,
       avg(loss) AS log_loss
FROM ranked
GROUP BY split
