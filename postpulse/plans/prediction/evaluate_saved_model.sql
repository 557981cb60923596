WITH lines AS MATERIALIZED ($feed_additions),
collected AS MATERIALIZED ($scored_examples),
held AS MATERIALIZED ($grown_posts),
got AS MATERIALIZED (SELECT post_id, ts, user_id FROM ($grown_reactions) JOIN held USING (post_id)),
sets AS (
    SELECT split AS post_set, x1, x2, label FROM collected
    UNION ALL
    SELECT 'feed', coalesce(length(content), 0),
           (SELECT count(*) FROM got WHERE user_id = p.user_id AND ts < p.created_at),
           ((SELECT count(*) FROM got WHERE post_id = p.post_id)
            > (SELECT median(engagement) FROM collected))::INT
    FROM held p WHERE since != ''
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS rank
    FROM (SELECT *, b0 + b1 * x1 + b2 * x2 AS logit
          FROM sets, (SELECT DISTINCT b0, b1, b2 FROM collected))
    WINDOW rising AS (PARTITION BY post_set ORDER BY logit)
)
SELECT post_set, count(*) AS n_posts,
       count(*) FILTER (label = 1 AND logit > 0) AS tp,
       count(*) FILTER (label = 0 AND logit > 0) AS fp,
       count(*) FILTER (label = 1 AND logit <= 0) AS fn,
       count(*) FILTER (label = 0 AND logit <= 0) AS tn,
       (tp + tn) / n_posts AS accuracy,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall,
       (avg(rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc,
       avg(if(logit > 40, logit, ln(1 + exp(logit))) - label * logit) AS log_loss,
       any_value(b1) * stddev_samp(x1) AS length_effect,
       any_value(b2) * stddev_samp(x2) AS history_effect
FROM ranked
GROUP BY post_set
