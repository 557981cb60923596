-- What all users get alike only scales the solution, so iterate x = 1 + 0.85 * links(x).
WITH RECURSIVE links AS (
    SELECT user_id AS actor, author_id AS author
    FROM ($received_reactions) WHERE user_id != author_id
), users AS (
    SELECT user_id, sum(incoming)::BIGINT AS n_received, sum(1 - incoming)::BIGINT AS n_made
    FROM (SELECT unnest([actor, author]) AS user_id, unnest([0, 1]) AS incoming FROM links)
    GROUP BY user_id
), edges AS MATERIALIZED (
    SELECT actor, author, 0.85 * count(*) / n_made AS share
    FROM links JOIN users ON user_id = actor GROUP BY actor, author, n_made
    UNION ALL
    SELECT user_id, user_id, 0 FROM users
), scores(step, user_id, score) AS (
    SELECT 0, user_id, 1::DOUBLE FROM users
    UNION ALL
    SELECT step + 1, author, 1 + sum(share * score)
    FROM scores JOIN edges ON actor = user_id WHERE step < 160 GROUP BY step, author
)
SELECT user_id, n_received, n_made, score / sum(score) OVER () AS influence
FROM scores JOIN users USING (user_id)
WHERE step = 160
