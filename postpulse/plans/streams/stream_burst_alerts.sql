WITH counted AS MATERIALIZED ($received_reactions),
hot AS (
    SELECT post_id, ts, count(*) OVER (
        PARTITION BY post_id ORDER BY ts
        RANGE BETWEEN INTERVAL '59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS rate
    FROM counted QUALIFY rate >= 4
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY post_id ORDER BY ts) + INTERVAL 1 HOUR AS after_pause
    FROM hot
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY post_id ORDER BY ts) AS burst
    FROM marked
)
SELECT post_id, min(ts) AS started_at, max(ts) AS last_at, count(*) AS n_hot, max(rate) AS peak_rate,
       max(ts) + INTERVAL 1 HOUR < (SELECT max(ts) FROM counted) AS ended
FROM numbered
GROUP BY post_id, burst
