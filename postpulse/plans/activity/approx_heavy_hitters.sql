WITH delivered AS (
    SELECT unnest(['post', 'actor']) AS entity, unnest([post_id, user_id]) AS entity_id
    FROM interactions WHERE kind IN ('like', 'comment')
)
SELECT entity, entity_id, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY entity))::BIGINT AS n_total
FROM delivered
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id
QUALIFY 1000 * estimated_rows > n_total
