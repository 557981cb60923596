SELECT post_id, author_id AS user_id, ts AS reached_at,
       ts < created_at + INTERVAL 1 HOUR AS within_first_hour
FROM ($received_reactions)
WHERE kind = 'like'
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ts) = 4
