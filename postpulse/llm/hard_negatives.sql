WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM $embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY vector, label) = 1
), scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
           list_dot_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (
           PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n ON n.anchor_id = p.anchor_id AND NOT n.alike
WHERE 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
