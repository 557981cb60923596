SELECT post_id,
       count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments,
       count(kind) AS engagement,
       max(ts) AS last_ts,
       max(collected_at) AS last_collected_at
FROM posts LEFT JOIN ($reactions) USING (post_id)
GROUP BY post_id
