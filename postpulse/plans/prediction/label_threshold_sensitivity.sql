WITH examples AS ($examples),
thresholds AS (
    SELECT unnest([50, 75, 90, 95, 99]) AS quantile_pct,
           round(unnest(quantile_cont(engagement, [0.5, 0.75, 0.9, 0.95, 0.99])), 8) AS threshold
    FROM examples
)
SELECT quantile_pct, threshold,
       count(*) FILTER (engagement > threshold) AS n_popular,
       n_popular / count(*) AS popular_share,
       sum(if(engagement > threshold, engagement, 0)) / nullif(sum(engagement), 0)
           AS engagement_share,
       avg(content_length) FILTER (engagement > threshold) AS mean_content_length,
       avg(prior_engagement) FILTER (engagement > threshold) AS mean_prior_engagement
FROM examples, thresholds
GROUP BY quantile_pct, threshold
