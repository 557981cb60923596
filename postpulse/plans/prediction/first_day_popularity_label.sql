WITH counted AS (
    SELECT post_id, likes + comments AS first_day_engagement,
           (created_at + INTERVAL 1 DAY <= (SELECT max(ts) FROM interactions)) IS TRUE AS mature
    FROM ($first_day_counts)
)
SELECT *, median(if(mature, first_day_engagement, NULL)) OVER () AS threshold,
       if(mature, first_day_engagement > threshold, NULL)::INT AS label
FROM counted
