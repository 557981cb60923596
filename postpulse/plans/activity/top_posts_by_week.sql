SELECT date_trunc('week', created_at)::DATE AS week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY engagement DESC, post_id))::INT
           AS place,
       post_id, user_id, engagement,
       engagement / nullif(sum(engagement) OVER (PARTITION BY week_start), 0) AS week_share
FROM ($post_counts)
QUALIFY place <= 10
