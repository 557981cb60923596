WITH counts AS ($post_counts),
pairs(grp, likes, comments) AS (
    SELECT 'all', likes, comments FROM counts
    UNION ALL
    SELECT 'below_cutoff', likes, comments FROM counts WHERE likes < 4
    UNION ALL
    SELECT 'inside_fences', likes, comments FROM counts ANTI JOIN ($iqr_outliers) USING (post_id)
    UNION ALL
    SELECT unnest(['all', 'below_cutoff', 'inside_fences']), NULL, NULL
)
SELECT grp AS scope, * EXCLUDE (grp, n_like_outliers) FROM ($pair_statistics)
