WITH measured AS (
    SELECT *, max(created_at) OVER () AS data_end,
           quantile_cont(coalesce(length(content), 0), [0.25, 0.5, 0.75]) OVER () AS quartiles
    FROM posts
), fourth_likes AS (
    SELECT post_id, ts FROM ($reactions) WHERE kind = 'like'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ts) = 4
), waits AS (
    SELECT unnest(['all', if(content IS NULL, 'none', (1 + len([q FOR q IN quartiles IF q < length(content)]))::VARCHAR)]) AS length_band,
           greatest(0, epoch_us(least(ts, data_end)) - epoch_us(created_at)) // 3600000000 AS age_hours,
           ts <= data_end AS reached
    FROM measured LEFT JOIN fourth_likes USING (post_id)
), risks AS (
    SELECT length_band, age_hours,
           (sum(count(*)) OVER (PARTITION BY length_band ORDER BY age_hours DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (reached) AS n_reached
    FROM waits GROUP BY length_band, age_hours
)
SELECT *, 1 - product(1 - n_reached / n_at_risk) OVER so_far AS share_reached,
       nullif(product(1 - n_reached / n_at_risk) OVER so_far, 0)
           * sqrt(sum(n_reached / n_at_risk / nullif(n_at_risk - n_reached, 0)) OVER so_far) AS std_error
FROM risks WHERE n_reached > 0
WINDOW so_far AS (PARTITION BY length_band ORDER BY age_hours)
