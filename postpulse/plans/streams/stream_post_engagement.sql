SELECT post_id, author_id AS user_id,
       count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments,
       count(*) AS engagement,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ($received_reactions)
GROUP BY post_id, author_id
