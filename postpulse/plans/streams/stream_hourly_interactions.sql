SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments,
       count(*) FILTER (collected_at > ts + INTERVAL 1 DAY) AS n_late
FROM ($reactions)
GROUP BY hour_start
