WITH sides AS (
    SELECT false AS is_new, content_length, prior_engagement FROM ($examples) WHERE split = 'train'
    UNION ALL
    SELECT true, content_length, prior_engagement FROM ($new_post_features)
), observed AS (
    SELECT *, quantile_cont(if(is_new, NULL, value), [0.25, 0.5, 0.75]) OVER (PARTITION BY feature)
        AS quartiles
    FROM sides UNPIVOT (value FOR feature IN (content_length, prior_engagement))
), shares AS (
    SELECT feature, band,
           count(*) FILTER (own_band = band AND NOT is_new) AS n_train,
           count(*) FILTER (own_band = band AND is_new) AS n_new,
           (n_train + 0.5) / (count(*) FILTER (NOT is_new) + 2) AS train_share,
           (n_new + 0.5) / (count(*) FILTER (is_new) + 2) AS new_share
    FROM (SELECT *, 1 + len([q FOR q IN quartiles IF q < value]) AS own_band FROM observed),
         unnest([1, 2, 3, 4]) AS bands(band)
    GROUP BY feature, band
)
SELECT *, sum((new_share - train_share) * ln(new_share / train_share)) OVER (PARTITION BY feature)
    AS stability_index
FROM shares
